"""Marts and the full refresh."""

from __future__ import annotations

import pytest

from seriesmart.operators import marts
from seriesmart.plans import marts as mart_jobs
from seriesmart.sources.catalog import read_stored
from tests.builders import month


def _monthly(spark, rows):
    return spark.createDataFrame(
        [(m, m.year, "estat", "A", "occupation", "x", metric, v, unit) for m, metric, v, unit in rows],
        "month date, year long, data_source string, scope string, category_type string, category string, "
        "metric_name string, value double, unit string",
    )


def test_yearly_mean_skips_nulls_and_splits_units(spark):
    monthly = _monthly(spark, [
        (month(2020, 1), "m", 1.0, "人"), (month(2020, 2), "m", None, "人"), (month(2020, 3), "m", 3.0, "人"),
        (month(2020, 4), "m", 10.0, "人 "), (month(2021, 1), "m", None, "人"),
    ])
    out = {(r.year, r.unit): r for r in marts.yearly_mart(monthly).collect()}
    assert out[(2020, "人")].value == pytest.approx(2.0) and out[(2020, "人 ")].value == 10.0
    assert out[(2021, "人")].value is None and out[(2020, "人")].aggregation_method == "AVG"


def test_overview_of_an_empty_mart(spark):
    empty = marts.yearly_mart(_monthly(spark, []))
    out = marts.overview(empty).first()
    assert (out.first_year, out.last_year, out.source_count, out.row_count) == (None, None, 0, 0)


def test_refresh_is_repeatable(spark, tiny_dir):
    first = {r.table_name: r.row_count for r in mart_jobs.refresh_marts(spark, tiny_dir).collect()}
    yearly = sorted(map(tuple, read_stored(spark, "yearly_mart").collect()), key=str)
    second = {r.table_name: r.row_count for r in mart_jobs.refresh_marts(spark, tiny_dir).collect()}
    assert first == second and set(first) == set(mart_jobs.REFRESHED_TABLES)
    assert sorted(map(tuple, read_stored(spark, "yearly_mart").collect()), key=str) == yearly
    audits = {(r.check_name, r.table_name) for r in read_stored(spark, "refresh_audits").collect()}
    assert ("duplicate_keys", "staged_indicators") in audits


def test_yearly_methods_follow_the_metric_master(spark):
    monthly = _monthly(spark, [
        (month(2020, 1), "m", 1.0, "人"), (month(2020, 2), "m", 3.0, "人"),
        (month(2020, 1), "s", 1.0, "人"), (month(2020, 2), "s", 3.0, "人"),
    ])
    master = spark.createDataFrame([("s", "sum")], "metric_name string, aggregation_method string")
    out = {r.metric_name: (r.value, r.aggregation_method) for r in marts.yearly_mart(monthly, methods=master).collect()}
    assert out == {"m": (2.0, "AVG"), "s": (4.0, "SUM")}
    with pytest.raises(ValueError):
        marts.yearly_mart(monthly, method="median")


def test_partitioned_marts_hold_the_same_rows_and_prune_by_year(spark, tiny_dir, capsys):
    mart_jobs.refresh(spark, tiny_dir)
    plain = sorted(map(tuple, read_stored(spark, "yearly_mart").collect()), key=str)
    layers = mart_jobs.refresh(spark, tiny_dir, partition_marts=True)
    yearly = read_stored(spark, "yearly_mart").select(*layers["yearly_mart"].columns)
    reordered = yearly.select("year", "data_source", "scope", "category_type", "category", "metric_name",
                              "value", "aggregation_method", "unit")
    assert sorted(map(tuple, reordered.collect()), key=str) == plain
    capsys.readouterr()
    read_stored(spark, "yearly_mart").filter("year = 2020").explain(mode="formatted")
    assert "PartitionFilters: [isnotnull(year" in capsys.readouterr().out
    mart_jobs.refresh(spark, tiny_dir)
