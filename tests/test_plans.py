"""Plan shape of the main jobs: no pair-producing joins, no Python in the data path, and
filters and projections that reach the Parquet scans."""

from __future__ import annotations

import pytest

from seriesmart.operators import crosstab, releases, reshape
from seriesmart.plans import indicators, marts, search_interest, workbooks
from seriesmart.sources.tables import RawTables

BUILDERS = {
    "staged_series": search_interest.staged_series,
    "calibrated_series": search_interest.calibrated_series,
    "monthly_mart": marts.monthly_rows,
    "yearly_mart": marts.yearly_rows,
    "staged_indicators": indicators.staged_indicators,
    "wide_rows": lambda raw: indicators.wide_rows(raw.indicator_obs),
    "reconcile": lambda raw: releases.reconcile(raw.indicator_obs, indicators.OVERLAPS),
    "extracted_observations": workbooks.extracted_observations,
}


def _plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain(mode="formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize("name", sorted(BUILDERS))
def test_no_pairwise_joins_and_no_python(spark, tiny_dir, capsys, name):
    plan = _plan(BUILDERS[name](RawTables(spark, tiny_dir)), capsys)
    for operator in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert operator not in plan, f"{name} plans {operator}"


@pytest.mark.parametrize("name", ["calibrated_series", "monthly_mart", "yearly_mart"])
def test_series_are_not_shuffled_to_meet_their_factors(spark, tiny_dir, capsys, name):
    plan = _plan(BUILDERS[name](RawTables(spark, tiny_dir)), capsys)
    shuffles = [block for block in plan.split("\n\n") if " Exchange" in block.strip().split("\n")[0]]
    assert "SortMergeJoin" not in plan and shuffles
    assert not any("trend_value" in block or "v1" in block for block in shuffles)


def test_period_and_columns_reach_the_export_scan(spark, tiny_dir, capsys):
    plan = _plan(search_interest.staged_series(RawTables(spark, tiny_dir)), capsys)
    scan = next(block for block in plan.split("\n\n") if "trend_exports.parquet" in block)
    assert "LessThanOrEqual(month,2025-12-01)" in scan and "GreaterThanOrEqual(month,2013-01-01)" in scan
    assert "loaded_at" not in scan.split("ReadSchema:")[1]


def test_header_rows_reach_the_cell_scan(spark, tiny_dir, capsys):
    from seriesmart.operators import crosstab
    plan = _plan(crosstab.header_months(RawTables(spark, tiny_dir).sheet_cells), capsys)
    scan = next(block for block in plan.split("\n\n") if "sheet_cells.parquet" in block)
    assert "In(row, [2,4])" in scan and "number" not in scan.split("ReadSchema:")[1]


def test_top_hits_limit_each_sheet_before_the_shuffle(spark, tiny_dir, capsys):
    plan = _plan(workbooks.top_hits_per_sheet(spark, tiny_dir), capsys)
    assert plan.count("WindowGroupLimit") >= 2


def test_release_pairs_are_folded_without_a_join(spark, tiny_dir, capsys):
    raw = RawTables(spark, tiny_dir)
    plan = _plan(releases.reconcile(raw.indicator_obs, indicators.OVERLAPS), capsys)
    assert "SortMergeJoin" not in plan and "BroadcastHashJoin" not in plan
    tree = plan.split("\n\n")[0]
    assert tree.count("Exchange (") == len(indicators.OVERLAPS)


@pytest.mark.parametrize("job", [marts.report_demand_counts, marts.report_demand_ratio])
def test_demand_reports_read_no_search_series(spark, tiny_dir, capsys, job):
    plan = _plan(job(spark, tiny_dir), capsys)
    assert "indicator_obs.parquet" in plan and "trend_exports.parquet" not in plan


@pytest.mark.parametrize("job", [indicators.adjust_seasonality, indicators.revision_history])
def test_series_are_shuffled_once(spark, tiny_dir, capsys, job):
    assert _plan(job(spark, tiny_dir), capsys).split("\n\n")[0].count(" Exchange (") == 1


def test_seasonality_shuffles_no_names(spark, tiny_dir, capsys):
    """Repeated in every row, they take more room than the values."""
    plan = _plan(indicators.adjust_seasonality(spark, tiny_dir), capsys)
    shuffles = [block for block in plan.split("\n\n") if " Exchange" in block.strip().split("\n")[0] and "value#" in block]
    assert len(shuffles) == 1 and not any(name in shuffles[0] for name in ("occupation_name#", "metric_name#"))


@pytest.mark.parametrize("job", [marts.duplicate_mart_keys, marts.audit_layers])
def test_audits_read_each_raw_table_at_most_twice(spark, tiny_dir, capsys, job):
    tree = _plan(job(spark, tiny_dir), capsys)
    for name in ("trend_exports", "indicator_obs"):
        assert 1 <= tree.count(f"{name}.parquet]") <= 2, name


def test_extraction_shuffles_the_cells_once(spark, tiny_dir, capsys):
    """Even if no table is small enough to be sent to every task."""
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        raw = RawTables(spark, tiny_dir)
        plan = _plan(workbooks.extracted_observations(raw, workbooks.workbook_faults(spark, tiny_dir)), capsys)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
    shuffles = [block for block in plan.split("\n\n") if " Exchange" in block.strip().split("\n")[0]]
    # Without broadcasts, the cells also meet the entity rows by a shuffle.
    assert sum("number#" in block for block in shuffles) == 2


def test_delivered_cells_are_shuffled_once_by_row_and_once_by_column(spark, tiny_dir, capsys):
    """Even if no table is small enough to be sent to every task."""
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        raw = RawTables(spark, tiny_dir)
        resolved = crosstab.resolve_sheets(raw.workbook_files, raw.workbook_sheets, raw.sheet_targets)
        plan = _plan(crosstab.delivered_observations(raw.sheet_cells, resolved, raw.entity_rows, "2013-01-01", "2025-12-01"), capsys)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
    shuffles = [block for block in plan.split("\n\n") if " Exchange" in block.strip().split("\n")[0]]
    assert sum("number#" in block or "value#" in block for block in shuffles) == 2


def test_extraction_sizes_its_parts_by_the_cells(spark, tiny_dir, monkeypatch):
    """A writer sorts a whole part, so parts must not grow with the tables."""
    raw = RawTables(spark, tiny_dir)
    rows = raw.sheet_cells.count()
    monkeypatch.setattr(reshape, "TASK_ROWS", rows // 40)
    assert workbooks.extracted_observations(raw).rdd.getNumPartitions() >= 40


def test_dealt_cells_carry_no_names_of_sheets_and_occupations(spark, tiny_dir, capsys):
    """A task holds all cells that it deals out to many parts, so these must be narrow."""
    plan = _plan(workbooks.extracted_observations(RawTables(spark, tiny_dir)), capsys)
    shuffles = [block for block in plan.split("\n\n") if " Exchange" in block.strip().split("\n")[0]]
    dealt = [block for block in shuffles if "number#" in block]
    assert len(dealt) == 1 and not any(name in dealt[0] for name in ("sheet#", "occupation_name#"))
