"""Workbook cross-tabs over hand-built cell tables: resolution, checks, extraction and search.

The workbooks, sheets and cells are made up for the test.
"""

from __future__ import annotations

import datetime as dt

import pytest

from seriesmart.operators import crosstab as ct
from tests.builders import cells, entity_rows, files, manifest, month, sheets, targets

IT = "情報処理・通信技術者"
WANTED = "第８表ー１　新規求人"


def _layout(spark, label=IT, padded_sheet="　第８表ー１　新規求人 ", extra_sheet=True):
    """Two workbooks: a.xlsx is well formed; b.xlsx lacks the wanted sheet."""
    sh = [("a.xlsx", "表紙", 0), ("a.xlsx", padded_sheet, 1), ("b.xlsx", "表紙", 0), ("b.xlsx", "第８表ー1 新規求人", 1)]
    if extra_sheet:
        sh.append(("a.xlsx", WANTED, 2))   # equal after stripping, but a higher index
    c = [
        ("a.xlsx", padded_sheet, 2, 2, "2015年"), ("a.xlsx", padded_sheet, 4, 2, "1月"),
        ("a.xlsx", padded_sheet, 2, 3, "2015年"), ("a.xlsx", padded_sheet, 4, 3, "２月"),
        ("a.xlsx", padded_sheet, 2, 4, "2015年"), ("a.xlsx", padded_sheet, 4, 4, "年計"),
        ("a.xlsx", padded_sheet, 12, 1, label), ("a.xlsx", padded_sheet, 12, 2, 10.0),
        ("a.xlsx", padded_sheet, 12, 3, "－"), ("a.xlsx", padded_sheet, 12, 4, 99.0),
        ("a.xlsx", padded_sheet, 13, 2, 0.0),
        ("a.xlsx", "表紙", 1, 1, f"{IT}の求人"),
        ("b.xlsx", "表紙", 1, 1, "新規求人と有効求人"),
    ]
    fl = files(spark, [("a.xlsx", "r1", "A"), ("b.xlsx", "r1", "B"), ("gone.xlsx", "r1", "C")])
    return fl, sheets(spark, sh), cells(spark, c), targets(spark, [(WANTED, "新規求人", "人")]), entity_rows(spark, [(12, IT)])


def test_resolution_strips_names_and_takes_the_lowest_index(spark):
    fl, sh, _, tg, _ = _layout(spark)
    out = {r.path: r for r in ct.resolve_sheets(fl, sh, tg).collect()}
    assert set(out) == {"a.xlsx", "b.xlsx"}
    assert (out["a.xlsx"].sheet, out["a.xlsx"].sheet_index) == ("　第８表ー１　新規求人 ", 1)
    assert out["b.xlsx"].sheet is None


def test_faults_name_every_file(spark):
    fl, sh, ce, tg, er = _layout(spark, label=f" {IT}　")
    faults = sorted((r.path, r.fault, r.sheet) for r in ct.workbook_faults(fl, sh, ce, tg, er).collect())
    assert faults == [("b.xlsx", "missing_sheet", WANTED), ("gone.xlsx", "missing_file", None)]


def test_wrong_missing_and_numeric_labels_are_violations(spark):
    for label in ["開発技術者", 12.0]:
        fl, sh, ce, tg, er = _layout(spark, label=label)
        out = ct.layout_violations(ct.resolve_sheets(fl, sh, tg), ce, er).collect()
        assert [(r.path, r.row, r.found) for r in out] == [("a.xlsx", 12, label if isinstance(label, str) else None)]
    fl, sh, ce, tg, _ = _layout(spark)
    out = ct.layout_violations(ct.resolve_sheets(fl, sh, tg), ce, entity_rows(spark, [(12, IT), (14, "製造技術者")]))
    assert [(r.row, r.found) for r in out.collect()] == [(14, None)]


def test_extraction_keeps_zero_and_turns_text_into_null(spark):
    fl, sh, ce, tg, er = _layout(spark)
    man = manifest(spark, [("r1", month(2015, 1), month(2015, 12))])
    out = sorted((r.month, r.value) for r in ct.extract_observations(fl, sh, ce, tg, er, man).collect())
    assert out == [(dt.date(2015, 1, 1), 10.0), (dt.date(2015, 2, 1), None)]


def test_extraction_skips_faulty_files_and_months_outside_the_period(spark):
    fl, sh, ce, tg, er = _layout(spark, label="開発技術者")
    man = manifest(spark, [("r1", month(2015, 1), month(2015, 12))])
    assert ct.extract_observations(fl, sh, ce, tg, er, man).count() == 0
    fl, sh, ce, tg, er = _layout(spark)
    man = manifest(spark, [("r1", month(2015, 2), month(2015, 12))])
    assert [r.month for r in ct.extract_observations(fl, sh, ce, tg, er, man).collect()] == [dt.date(2015, 2, 1)]


def test_extraction_tells_padded_names_apart_and_keeps_repeated_rows(spark):
    fl, sh, ce, tg, _ = _layout(spark)
    other = [("a.xlsx", WANTED, 2, 2, "2015年"), ("a.xlsx", WANTED, 4, 2, "1月"), ("a.xlsx", WANTED, 12, 2, 77.0)]
    ce = ce.union(cells(spark, [*other, ("a.xlsx", "　第８表ー１　新規求人 ", 12, 2, 10.0)]))
    er = entity_rows(spark, [(12, IT), (12, f"{IT} ")])
    man = manifest(spark, [("r1", month(2015, 1), month(2015, 1))])
    out = sorted((r.occupation_name, r.value) for r in ct.extract_observations(fl, sh, ce, tg, er, man).collect())
    assert out == [(IT, 10.0), (IT, 10.0), (f"{IT} ", 10.0), (f"{IT} ", 10.0)]


def test_read_cells_fails_naming_absent_files_unless_skipping(spark):
    fl, sh, ce, _, _ = _layout(spark)
    with pytest.raises(FileNotFoundError, match="gone.xlsx"):
        ct.read_cells(ce, fl, sh)
    assert ct.read_cells(ce, fl, sh, on_missing="skip").count() == ce.count()


def test_a_workbook_with_only_empty_sheets_is_present(spark):
    fl, sh = files(spark, [("blank.xlsx", "r1", "A")]), sheets(spark, [("blank.xlsx", "Sheet1", 0)])
    assert ct.read_cells(_layout(spark)[2], fl, sh).count() == 0


def test_configuration_tables_of_any_size(spark):
    many = 100_001
    fl, sh = files(spark, [("a.xlsx", "r1", "A")]), sheets(spark, [("a.xlsx", f" s{many - 1} ", 0)])
    wanted = spark.range(many).selectExpr("concat('s', id) AS wanted_sheet", "'m' AS metric_name", "'u' AS unit")
    found = ct.resolve_sheets(fl, sh, wanted)
    assert found.count() == many and found.filter("sheet IS NOT NULL").first().wanted_sheet == f"s{many - 1}"
    rows = spark.range(many).selectExpr("CAST(id + 1 AS INT) AS row", "concat('o', id) AS occupation_name")
    ce = cells(spark, [("a.xlsx", f" s{many - 1} ", many, 1, f"o{many - 1}")])
    assert ct.layout_violations(found, ce, rows).count() == many - 1


def test_sheet_catalog_counts_empty_sheets(spark):
    fl, sh, ce, _, _ = _layout(spark)
    out = {(r.path, r.sheet_index): r.cell_count for r in ct.sheet_catalog(fl, sh, ce).collect()}
    assert out[("a.xlsx", 2)] == 0 and out[("a.xlsx", 1)] == 11 and out[("b.xlsx", 1)] == 0


def test_search_counts_a_cell_with_two_keywords_once(spark):
    _, _, ce, _, _ = _layout(spark)
    hits = ct.search_cells(ce, ["新規求人", "有効求人", IT]).collect()
    assert sorted((r.path, r.address) for r in hits) == [("a.xlsx", "A1"), ("a.xlsx", "A12"), ("b.xlsx", "A1")]


def test_top_hits_keeps_thirty_and_reports_the_rest(spark):
    rows = [("p", "s", r, c, "新規求人") for r in range(1, 8) for c in range(1, 6)]  # 35 hits
    hits = ct.search_cells(cells(spark, rows), ["新規求人"])
    out = ct.top_hits_per_sheet(hits, 30).collect()
    assert len(out) == 30 and {r.more for r in out} == {5}
    assert [(r.row, r.col) for r in sorted(out, key=lambda r: r.rank)][:6] == [
        (1, 1), (1, 2), (1, 3), (1, 4), (1, 5), (2, 1)]
