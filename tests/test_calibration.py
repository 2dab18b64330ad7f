"""Calibration semantics on hand-sized groups, worked out by hand."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from seriesmart.operators import calibration as cal
from tests.builders import exports, groups, month, slots

SE = "システムエンジニア"  # the anchor series of the family
PG = "プログラマー"


def _family(spark, base_anchor, other_anchor, other_series, roles=("base", "rescaled")):
    """Base group 1 (anchor only) and group 2 (anchor in slot 1, another series in slot 2)."""
    n = len(base_anchor)
    rows = [(1, month(2015, i + 1), [base_anchor[i]]) for i in range(n)]
    rows += [(2, month(2015, i + 1), [other_anchor[i], other_series[i]]) for i in range(n)]
    sl = slots(spark, [(1, 1, SE, "role_name"), (2, 1, SE, "role_name"), (2, 2, PG, "role_name")])
    gr = groups(spark, [(1, 100, roles[0], SE), (2, 100, roles[1], SE)])
    return exports(spark, rows), sl, gr


def _calibrate(spark, ex, sl, gr, start="2013-01-01", end="2025-12-01"):
    staged = cal.stage_series(ex, sl, gr, start, end)
    return staged, cal.calibrate(staged, gr)


def _values(df, export_id, keyword):
    rows = df.filter(f"export_id = {export_id}").filter(df.keyword == keyword).orderBy("month").collect()
    return [(r.adjusted_trend_value, r.adjustment_factor) for r in rows]


def test_factor_is_a_ratio_of_means(spark):
    ex, sl, gr = _family(spark, [10, 50], [40, 80], [8, 100])
    staged, out = _calibrate(spark, ex, sl, gr)
    factors = {r.export_id: r.factor for r in cal.anchor_factors(staged, gr).collect()}
    assert factors == {2: pytest.approx(0.5)}
    assert _values(out, 2, PG) == [(pytest.approx(4.0), 0.5), (pytest.approx(50.0), 0.5)]
    # the rescaled group's copy of the anchor is dropped; the base anchor stays
    assert out.filter(out.keyword == SE).select("export_id").distinct().collect()[0].export_id == 1


def test_period_filter_comes_first(spark):
    ex, sl, gr = _family(spark, [10, 50], [40, 80], [8, 100])
    staged, _ = _calibrate(spark, ex, sl, gr, end="2015-01-01")
    assert cal.anchor_factors(staged, gr).first().factor == pytest.approx(0.25)


def test_values_are_not_clamped(spark):
    ex, sl, gr = _family(spark, [80], [20], [50])
    _, out = _calibrate(spark, ex, sl, gr)
    assert _values(out, 2, PG) == [(pytest.approx(200.0), pytest.approx(4.0))]


def test_zero_own_anchor_gives_null_factor_and_keeps_rows(spark):
    ex, sl, gr = _family(spark, [10, 50], [0, 0], [8, 100])
    staged, out = _calibrate(spark, ex, sl, gr)
    assert _values(out, 2, PG) == [(None, None), (None, None)]
    reasons = {r.export_id: r.reason for r in cal.missing_anchor_groups(staged, gr).collect()}
    assert reasons == {2: "zero_anchor_mean"}


def test_base_factor_is_literal_one_even_with_zero_base_mean(spark):
    ex, sl, gr = _family(spark, [0, 0], [40, 80], [8, 100])
    _, out = _calibrate(spark, ex, sl, gr)
    assert {r.adjustment_factor for r in out.filter("export_id = 1").collect()} == {1.0}
    assert {r.adjustment_factor for r in out.filter("export_id = 2").collect()} == {0.0}


def test_unconfigured_group_keeps_rows_with_nulls(spark):
    ex, sl, gr = _family(spark, [10, 50], [40, 80], [8, 100], roles=("base", None))
    staged, out = _calibrate(spark, ex, sl, gr)
    # not rescaled, so its anchor copy is not dropped either
    assert _values(out, 2, PG) == [(None, None), (None, None)]
    assert len(_values(out, 2, SE)) == 2
    assert {r.reason for r in cal.missing_anchor_groups(staged, gr).collect()} == {"not_configured"}


def test_missing_anchor_affects_only_its_group(spark):
    rows = [(1, month(2015, 1), [10]), (2, month(2015, 1), [None, 5]), (3, month(2015, 1), [7])]
    sl = slots(spark, [(1, 1, SE, "role_name"), (2, 1, SE, "role_name"), (2, 2, PG, "role_name"),
                       (3, 1, "IT 未経験", "beginner_query")])
    gr = groups(spark, [(1, 100, "base", SE), (2, 100, "rescaled", SE), (3, 100, "standalone", None)])
    staged, out = _calibrate(spark, exports(spark, rows), sl, gr)
    assert _values(out, 2, PG) == [(None, None)]
    assert _values(out, 3, "IT 未経験") == [(7.0, 1.0)]
    assert {r.reason for r in cal.missing_anchor_groups(staged, gr).collect()} == {"no_anchor_rows"}


def test_no_base_anchor_reason(spark):
    rows = [(1, month(2015, 1), [None, 3]), (2, month(2015, 1), [4, 5])]
    sl = slots(spark, [(1, 1, SE, "role_name"), (1, 2, PG, "role_name"), (2, 1, SE, "role_name"),
                       (2, 2, PG, "role_name")])
    gr = groups(spark, [(1, 100, "base", SE), (2, 100, "rescaled", SE)])
    staged, _ = _calibrate(spark, exports(spark, rows), sl, gr)
    assert {(r.export_id, r.reason) for r in cal.missing_anchor_groups(staged, gr).collect()} == {
        (2, "no_base_anchor")}


def test_standalone_series_with_anchor_label_is_kept(spark):
    rows = [(1, month(2015, 1), [10]), (3, month(2015, 1), [9])]
    sl = slots(spark, [(1, 1, SE, "role_name"), (3, 1, SE, "role_name")])
    gr = groups(spark, [(1, 100, "base", SE), (3, 100, "standalone", None)])
    _, out = _calibrate(spark, exports(spark, rows), sl, gr)
    assert _values(out, 3, SE) == [(9.0, 1.0)]


def test_staging_drops_null_and_unlabelled_cells_and_keeps_zeros(spark):
    rows = [(1, month(2015, 1), [0, None, 5]), (1, month(2015, 1), [0, None, 5]), (1, month(2026, 1), [3])]
    sl = slots(spark, [(1, 1, SE, "role_name"), (1, 2, PG, "role_name")])
    gr = groups(spark, [(1, 100, "base", SE)])
    staged = cal.stage_series(exports(spark, rows), sl, gr, "2013-01-01", "2025-12-01")
    got = sorted((r.keyword, r.trend_value, r.is_anchor) for r in staged.collect())
    assert got == [(SE, 0, True), (SE, 0, True)]


def test_mid_month_date_in_last_month_falls_outside(spark):
    rows = [(1, month(2025, 12), [1]), (1, month(2025, 12, 15), [2])]
    sl = slots(spark, [(1, 1, SE, "role_name")])
    gr = groups(spark, [(1, 100, "base", SE)])
    staged = cal.stage_series(exports(spark, rows), sl, gr, "2013-01-01", "2025-12-01")
    assert [r.trend_value for r in staged.collect()] == [1]


@settings(max_examples=8, deadline=None)
@given(
    base=st.lists(st.integers(1, 100), min_size=1, max_size=4),
    other=st.lists(st.integers(1, 100), min_size=1, max_size=4),
    scale=st.integers(2, 5),
)
def test_rescaling_a_group_leaves_its_calibrated_values_unchanged(spark, base, other, scale):
    n = min(len(base), len(other))
    series = list(range(1, n + 1))
    ex1, sl, gr = _family(spark, base[:n], other[:n], series)
    ex2, _, _ = _family(spark, base[:n], [v * scale for v in other[:n]], [v * scale for v in series])
    _, out1 = _calibrate(spark, ex1, sl, gr)
    _, out2 = _calibrate(spark, ex2, sl, gr)
    a = [v for v, _ in _values(out1, 2, PG)]
    b = [v for v, _ in _values(out2, 2, PG)]
    assert b == pytest.approx(a)


def _no_rescaled_anchor(spark):
    rows = [(1, month(2015, 1), [10]), (2, month(2015, 1), [None, 5]), (3, month(2015, 1), [7])]
    sl = slots(spark, [(1, 1, SE, "role_name"), (2, 1, SE, "role_name"), (2, 2, PG, "role_name"),
                       (3, 1, "IT 未経験", "beginner_query")])
    gr = groups(spark, [(1, 100, "base", SE), (2, 100, "rescaled", SE), (3, 100, "standalone", None)])
    return cal.stage_series(exports(spark, rows), sl, gr, "2013-01-01", "2025-12-01"), gr


def test_missing_anchor_can_raise(spark):
    staged, gr = _no_rescaled_anchor(spark)
    with pytest.raises(ValueError, match="2"):
        cal.calibrate(staged, gr, on_missing_anchor="error")


def test_missing_anchor_can_empty_the_result(spark):
    staged, gr = _no_rescaled_anchor(spark)
    assert cal.calibrate(staged, gr, on_missing_anchor="empty").count() == 0
    ex, sl, gr2 = _family(spark, [10, 50], [40, 80], [8, 100])
    complete = cal.stage_series(ex, sl, gr2, "2013-01-01", "2025-12-01")
    assert cal.calibrate(complete, gr2, on_missing_anchor="empty").count() == cal.calibrate(complete, gr2).count()
