"""Release splicing, reconciliation and the audits, each shown to find known defects."""

from __future__ import annotations

import pytest

from seriesmart.operators import quality, releases
from seriesmart.operators.reshape import pivot_metrics
from seriesmart.sources.tables import INDICATOR_OBS
from tests.builders import manifest, month, observations

IT = "情報処理・通信技術者"
NEW = "新規求人"


def _obs(spark):
    return observations(spark, [
        (month(2012, 11), "A", IT, NEW, 1.0, "人", "old"),
        (month(2012, 12), "A", IT, NEW, 2.0, "人", "old"),
        (month(2012, 12), "A", IT, NEW, 2.0, "人", "old"),   # exact repeat
        (month(2013, 1), "A", IT, NEW, 3.0, "人", "old"),    # outside old's trusted period
        (month(2012, 12), "A", IT, NEW, 2.5, "人", "new"),   # revised, outside new's period
        (month(2013, 1), "A", IT, NEW, 3.0, "人", "new"),
        (month(2013, 2), "A", IT, NEW, None, "人", "new"),   # suppressed value
        (month(2013, 2), "A", IT, NEW, 9.0, "人", "prelim"),  # unlisted release
    ])


def _manifest(spark):
    return manifest(spark, [("old", month(2004, 1), month(2012, 12)), ("new", month(2013, 1), month(2025, 12))])


def test_splice_and_quarantine_account_for_every_row(spark):
    obs, man = _obs(spark), _manifest(spark)
    kept = releases.splice(obs, man).collect()
    dropped = releases.untrusted(obs, man).collect()
    assert len(kept) + len(dropped) == obs.count()
    assert sorted((r.source_file, r.month.month) for r in kept) == [
        ("new", 1), ("new", 2), ("old", 11), ("old", 12), ("old", 12)]
    assert sorted((r.source_file, r.reason) for r in dropped) == [
        ("new", "outside_period"), ("old", "outside_period"), ("prelim", "unlisted_release")]


def test_overlapping_trusted_periods_give_duplicates_that_the_audit_reports(spark):
    obs = _obs(spark)
    man = manifest(spark, [("old", month(2004, 1), month(2013, 1)), ("new", month(2013, 1), month(2025, 12))])
    dupes = quality.duplicate_keys(releases.splice(obs, man), releases.OBSERVATION_KEY).collect()
    assert sorted((r.month.isoformat(), r.row_count) for r in dupes) == [("2012-12-01", 2), ("2013-01-01", 2)]


def test_release_coverage(spark):
    rows = {r.source_file: r for r in releases.release_coverage(_obs(spark), _manifest(spark)).collect()}
    assert (rows["old"].row_count, rows["old"].distinct_months, rows["old"].rows_outside) == (4, 3, 1)
    assert rows["prelim"].trusted_start is None and rows["prelim"].rows_outside == 1
    assert rows["new"].first_month == month(2012, 12) and rows["new"].last_month == month(2013, 2)


def test_reconcile_lists_one_sided_and_unequal_keys(spark):
    obs = observations(spark, [
        (month(2022, 1), "A", IT, NEW, 1.0, "人", "r1"), (month(2022, 1), "A", IT, NEW, 1.0, "人", "r2"),
        (month(2022, 2), "A", IT, NEW, 1.0, "人", "r1"), (month(2022, 2), "A", IT, NEW, 2.0, "人", "r2"),
        (month(2022, 3), "A", IT, NEW, 1.0, "人", "r1"),
        (month(2022, 4), "A", IT, NEW, 1.0, "人", "r2"), (month(2022, 4), "A", IT, NEW, 1.0, "人", "r2"),
        (month(2022, 5), "A", IT, NEW, None, "人", "r1"), (month(2022, 5), "A", IT, NEW, None, "人", "r2"),
        (month(2022, 6), "A", IT, NEW, None, "人", "r1"), (month(2022, 6), "A", IT, NEW, 3.0, "人", "r2"),
        (month(2023, 1), "A", IT, NEW, 5.0, "人", "r1"),
    ])
    out = releases.reconcile(obs, [("r1", "r2", "2022-01-01", "2022-12-01")]).collect()
    assert sorted((r.month.month, r.status) for r in out) == [
        (2, "differs"), (3, "only_old"), (4, "only_new"), (6, "differs")]


def test_null_counts_on_empty_input_are_null(spark):
    out = quality.null_counts(spark.createDataFrame([], INDICATOR_OBS)).first()
    assert out.total_rows == 0 and out.value_nulls is None and out.month_nulls is None


def test_null_counts_count_nulls_not_blanks(spark):
    obs = observations(spark, [(month(2020, 1), "A", "", NEW, None, "人", "r"), (None, "A", " ", NEW, 1.0, None, "r")])
    out = quality.null_counts(obs).first()
    assert (out.total_rows, out.month_nulls, out.occupation_name_nulls, out.value_nulls, out.unit_nulls) == (2, 1, 0, 1, 1)


def test_incomplete_years_sees_mid_month_dates_and_gaps(spark):
    df = spark.createDataFrame([(month(2020, m),) for m in range(1, 13)] + [(month(2020, 5, 15),)]
                               + [(month(2021, m),) for m in range(1, 12)], "month date")
    assert sorted((r.year, r.month_count) for r in quality.incomplete_years(df).collect()) == [(2020, 13), (2021, 11)]


def test_incomplete_years_per_series(spark):
    df = spark.createDataFrame([("A", month(2020, m)) for m in range(1, 13)]
                               + [("B", month(2020, m)) for m in range(1, 13) if m != 6], "s string, month date")
    assert quality.incomplete_years(df).count() == 0
    assert [(r.s, r.month_count) for r in quality.incomplete_years(df, by=("s",)).collect()] == [("B", 11)]


def test_profile_of_empty_table(spark):
    out = quality.profile_table(spark.createDataFrame([], "month date"), "t").first()
    assert (out.row_count, out.distinct_months, out.first_month) == (0, None, None)


def test_check_counts_reports_missing_keys_as_zero(spark):
    actual = spark.createDataFrame([("a", 12), ("b", 11)], "k string, actual_rows long")
    expected = spark.createDataFrame([("a", 12), ("b", 12), ("c", 12)], "k string, expected_rows long")
    out = quality.check_counts(actual, expected, ["k"]).collect()
    assert sorted((r.k, r.actual_rows) for r in out) == [("b", 11), ("c", 0)]


def test_pivot_keeps_keys_with_only_unlisted_metrics_and_takes_the_largest(spark):
    obs = observations(spark, [
        (month(2020, 1), "A", IT, NEW, 1.0, "人", "r"), (month(2020, 1), "A", IT, NEW, 3.0, "人", "r"),
        (month(2020, 1), "B", IT, "新規求職", 5.0, "人", "r"),
    ])
    out = {r.office_code: r for r in pivot_metrics(obs, ["month", "office_code"], {NEW: "new"}).collect()}
    assert out["A"].new == 3.0 and out["B"].new is None


@pytest.mark.parametrize("values", [[1.0, 2.0], [5.0], [0.0, 7.5, 3.25]])
def test_pivot_undoes_unpivot(spark, values):
    from seriesmart.operators.reshape import unpivot_columns
    wide = spark.createDataFrame([(i, *values) for i in range(3)],
                                 "id long, " + ", ".join(f"c{j} double" for j in range(len(values))))
    long = unpivot_columns(wide, ["id"], {f"c{j}": f"c{j}" for j in range(len(values))}, "metric_name", "value")
    back = pivot_metrics(long, ["id"], {f"c{j}": f"c{j}" for j in range(len(values))})
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, wide.collect()))


from hypothesis import given, settings
from hypothesis import strategies as st


@settings(max_examples=10, deadline=None)
@given(
    months=st.lists(st.tuples(st.integers(1, 24), st.sampled_from(["old", "new", "prelim"])), min_size=1, max_size=20),
    old_end=st.integers(1, 24),
    new_start=st.integers(1, 24),
)
def test_splice_and_quarantine_partition_the_rows(spark, months, old_end, new_start):
    def m(i):
        return month(2020 + (i - 1) // 12, (i - 1) % 12 + 1)

    obs = observations(spark, [(m(i), "A", IT, NEW, float(i), "人", r) for i, r in months])
    man = manifest(spark, [("old", m(1), m(old_end)), ("new", m(new_start), m(24))])
    kept = {(r.month, r.source_file) for r in releases.splice(obs, man).collect()}
    dropped = releases.untrusted(obs, man).collect()
    assert releases.splice(obs, man).count() + len(dropped) == len(months)
    for i, r in months:
        trusted = (r == "old" and i <= old_end) or (r == "new" and i >= new_start)
        assert ((m(i), r) in kept) == trusted


def test_derived_overlaps_match_the_reconciled_pairs(spark, small_dir):
    from seriesmart.plans import indicators
    got = {(r.old_release, r.new_release, r.first_month.isoformat(), r.last_month.isoformat())
           for r in indicators.release_overlaps(spark, small_dir).collect()}
    assert got == set(indicators.OVERLAPS)


def test_expected_counts_ignore_months_before_the_period(spark, tmp_path):
    from seriesmart.plans import indicators
    every = [(2013 + at // 12, at % 12 + 1) for at in range(156)]
    rows = [(month(*one), "A", indicators.IT_OCCUPATION, name, 1.0, "人", "r") for name in indicators.DEMAND_METRICS for one in [(2012, 12), *every]]
    rows += [(month(2012, 12), "old", indicators.IT_OCCUPATION, indicators.DEMAND_METRICS[0], 1.0, "人", "r")]
    observations(spark, rows).write.parquet(f"{tmp_path}/indicator_obs.parquet")
    manifest(spark, [("r", month(2004, 1), month(2025, 12))]).write.parquet(f"{tmp_path}/release_periods.parquet")
    found = indicators.check_expected_counts(spark, str(tmp_path)).collect()
    assert {(row.office_code, row.actual_rows) for row in found} == {("old", 0)} and len(found) == 3
