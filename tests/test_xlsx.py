"""Workbook decoding against workbooks written here from hand-written XML parts.

The workbook, its sheet names, labels and values are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import io
import os
import re
import tempfile
import zipfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from seriesmart.operators import crosstab as ct
from seriesmart.plans.workbooks import ingest_delivery
from seriesmart.sources.catalog import read_stored
from seriesmart.sources.tables import WORKBOOK_BYTES
from seriesmart.sources.xlsx import decode_cells, decode_contents, read_workbook_cells, read_workbook_sheets, sheet_names
from tests.builders import cells, entity_rows, files, manifest, month, targets
from tests.compare import normalise

NS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
RNS = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'

WORKBOOK = f"""<?xml version="1.0" encoding="UTF-8" standalone="yes"?>
<workbook {NS} {RNS}><sheets>
<sheet name="表紙" sheetId="1" r:id="rId1"/>
<sheet name="　第８表ー１　新規求人 " sheetId="2" r:id="rId2"/>
<sheet name="空" sheetId="3" r:id="rId3"/>
</sheets></workbook>"""

RELS = """<?xml version="1.0" encoding="UTF-8" standalone="yes"?>
<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">
<Relationship Id="rId1" Type="worksheet" Target="worksheets/sheet1.xml"/>
<Relationship Id="rId2" Type="worksheet" Target="/xl/worksheets/data.xml"/>
<Relationship Id="rId3" Type="worksheet" Target="worksheets/sheet3.xml"/>
<Relationship Id="rId4" Type="sharedStrings" Target="sharedStrings.xml"/>
</Relationships>"""

# index 0: plain; 1: rich text in two runs; 2: text with a phonetic run that must be skipped
SHARED = f"""<?xml version="1.0" encoding="UTF-8" standalone="yes"?>
<sst {NS} count="4" uniqueCount="4">
<si><t>2015年</t></si>
<si><r><t>情報処理・</t></r><r><rPr><b/></rPr><t>通信技術者</t></r></si>
<si><t>1月</t><rPh sb="0" eb="1"><t>イチガツ</t></rPh></si>
<si><t xml:space="preserve"> 職業安定業務統計 </t></si>
</sst>"""

COVER = f"""<?xml version="1.0" encoding="UTF-8" standalone="yes"?>
<worksheet {NS}><sheetData>
<row r="2"><c r="B2" t="s"><v>3</v></c><c r="C2" s="1"/></row>
</sheetData></worksheet>"""

DATA = f"""<?xml version="1.0" encoding="UTF-8" standalone="yes"?>
<worksheet {NS}><sheetData>
<row r="2"><c r="B2" t="s"><v>0</v></c><c r="C2" t="str"><f>B2</f><v>2015年</v></c></row>
<row r="4"><c r="B4" t="s"><v>2</v></c><c r="C4" t="inlineStr"><is><t>２月</t></is></c></row>
<row r="12"><c r="A12" t="s"><v>1</v></c><c r="B12"><v>688</v></c><c r="C12"><f>B12*2</f><v>1376.5</v></c>
<c r="D12" s="3"/><c r="E12" t="inlineStr"><is><t>－</t></is></c></row>
</sheetData></worksheet>"""

EMPTY = f"""<?xml version="1.0" encoding="UTF-8" standalone="yes"?>
<worksheet {NS}><sheetData/></worksheet>"""


def _workbook(path: str) -> None:
    with zipfile.ZipFile(path, "w") as zf:
        zf.writestr("xl/workbook.xml", WORKBOOK)
        zf.writestr("xl/_rels/workbook.xml.rels", RELS)
        zf.writestr("xl/sharedStrings.xml", SHARED)
        zf.writestr("xl/worksheets/sheet1.xml", COVER)
        zf.writestr("xl/worksheets/data.xml", DATA)
        zf.writestr("xl/worksheets/sheet3.xml", EMPTY)


EXPECTED = [
    ("表紙", 0, 2, 2, "B2", " 職業安定業務統計 ", None),
    ("　第８表ー１　新規求人 ", 1, 2, 2, "B2", "2015年", None),
    ("　第８表ー１　新規求人 ", 1, 2, 3, "C2", "2015年", None),
    ("　第８表ー１　新規求人 ", 1, 4, 2, "B4", "1月", None),
    ("　第８表ー１　新規求人 ", 1, 4, 3, "C4", "２月", None),
    ("　第８表ー１　新規求人 ", 1, 12, 1, "A12", "情報処理・通信技術者", None),
    ("　第８表ー１　新規求人 ", 1, 12, 2, "B12", None, 688.0),
    ("　第８表ー１　新規求人 ", 1, 12, 3, "C12", None, 1376.5),
    ("　第８表ー１　新規求人 ", 1, 12, 5, "E12", "－", None),
]


def test_decoder_reads_every_kind_of_cell():
    d = tempfile.mkdtemp(prefix="seriesmart-xlsx-")
    _workbook(f"{d}/a.xlsx")
    content = open(f"{d}/a.xlsx", "rb").read()
    assert sheet_names(content) == ["表紙", "　第８表ー１　新規求人 ", "空"]
    assert list(decode_cells(content)) == EXPECTED
    assert [c[2] for c in decode_cells(content, rows=[12])] == [12, 12, 12, 12]


def test_cells_without_an_address_follow_the_one_before(tmp_path):
    _workbook(f"{tmp_path}/a.xlsx")
    rows = '<sheetData><row><c><v>1</v></c></row><row r="5"><c r="ab5" s="1"/><c><v>2</v></c><c s="1"/><c><v>3</v></c></row><row><c/><c><v>4</v></c></row></sheetData>'
    content = _changed((tmp_path / "a.xlsx").read_bytes(), "xl/worksheets/sheet3.xml", "<sheetData/>", rows)
    found = [cell[2:] for cell in decode_cells(content, sheets=["空"])]
    assert found == [(1, 1, "A1", None, 1.0), (5, 29, "AC5", None, 2.0), (5, 31, "AE5", None, 3.0), (6, 2, "B6", None, 4.0)]


def _position(cell):
    return cell[1], cell[2], cell[3]


def test_workbooks_decode_on_executors_and_feed_the_extraction(spark):
    d = tempfile.mkdtemp(prefix="seriesmart-xlsx-")
    os.makedirs(f"{d}/r1")
    for name in ("a.xlsx", "b.xlsx"):
        _workbook(f"{d}/r1/{name}")
    root = f"file:{d}/"
    cells = read_workbook_cells(spark, f"{d}/r1/*.xlsx", root=root, chunk_rows=4)
    got = sorted((tuple(r) for r in cells.filter("path = 'r1/a.xlsx'").drop("path").collect()), key=_position)
    assert got == sorted(EXPECTED, key=_position)
    sheets = read_workbook_sheets(spark, f"{d}/r1/*.xlsx", root=root)
    assert sheets.count() == 6 and sheets.filter("sheet = '空'").count() == 2
    fl = files(spark, [("r1/a.xlsx", "r1", "A"), ("r1/b.xlsx", "r1", "B")])
    obs = ct.extract_observations(
        fl, sheets, cells, targets(spark, [("第８表ー１　新規求人", "新規求人", "人")]),
        entity_rows(spark, [(12, "情報処理・通信技術者")]), manifest(spark, [("r1", month(2015, 1), month(2015, 12))]),
    )
    assert sorted((r.office_code, r.month.month, r.value) for r in obs.collect()) == [
        ("A", 1, 688.0), ("A", 2, 1376.5), ("B", 1, 688.0), ("B", 2, 1376.5)]


def test_listed_workbooks_fail_on_absent_files_unless_skipping(spark):
    from seriesmart.sources.xlsx import read_listed_workbooks

    d = tempfile.mkdtemp(prefix="seriesmart-xlsx-")
    os.makedirs(f"{d}/landing/r1")
    _workbook(f"{d}/landing/r1/a.xlsx")
    _workbook(f"{d}/landing/r1/unlisted.xlsx")
    listing = files(spark, [("landing/r1/a.xlsx", "r1", "A"), ("landing/r1/gone.xlsx", "r1", "B")])
    with pytest.raises(FileNotFoundError, match="gone.xlsx"):
        read_listed_workbooks(spark, listing, d, root=f"file:{d}/")
    cells = read_listed_workbooks(spark, listing, d, root=f"file:{d}/", on_missing="skip")
    assert {r.path for r in cells.select("path").distinct().collect()} == {"landing/r1/a.xlsx"}
    assert cells.count() == len(EXPECTED)


def _changed(content: bytes, part: str, old: str, new: str) -> bytes:
    """The workbook with one text of one part replaced."""
    out = io.BytesIO()
    with zipfile.ZipFile(io.BytesIO(content)) as old_zip, zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as new_zip:
        for name in old_zip.namelist():
            data = old_zip.read(name)
            new_zip.writestr(name, data.replace(old.encode(), new.encode()) if name == part else data)
    return out.getvalue()


def test_delivered_bytes_decode_and_damaged_files_are_reported(spark, tmp_path):
    _workbook(f"{tmp_path}/a.xlsx")
    content = (tmp_path / "a.xlsx").read_bytes()
    sheet = "xl/worksheets/data.xml"
    rows = [  # all but the first two are deliberately damaged
        ("a.xlsx", content), ("deflated.xlsx", _changed(content, sheet, "", "")), ("cut.xlsx", content[:len(content) // 2]), ("none.xlsx", None),
        ("malformed.xlsx", _changed(content, sheet, "</row>", "</raw>")), ("string.xlsx", _changed(content, sheet, "<v>1</v>", "<v>99</v>")),
        ("number.xlsx", _changed(content, sheet, "<v>688</v>", "<v>6 8</v>")), ("index.xlsx", _changed(content, "xl/workbook.xml", "rId2", "rId9")),
        ("flipped.xlsx", content.replace("職業安定業務統計".encode(), "職業安定業務統訃".encode())),
    ]
    cells, sheets, faults = decode_contents(spark.createDataFrame(rows, WORKBOOK_BYTES), chunk_rows=2)
    for path in ("a.xlsx", "deflated.xlsx"):
        assert sorted(tuple(row)[1:] for row in cells.filter(F.col("path") == path).collect()) == sorted(EXPECTED)
    assert {row.path for row in faults.collect()} == {path for path, _ in rows[2:]} and cells.count() == 2 * len(EXPECTED)
    assert sheets.count() == 6 and sheets.filter("sheet = '空'").count() == 2


def _plain_observations(base_dir):
    """The observations of a delivery, read file by file."""
    targets = {row["wanted_sheet"].strip(): (row["metric_name"], row["unit"]) for row in pq.read_table(f"{base_dir}/sheet_targets.parquet").to_pylist()}
    names = {row["occupation_name"].strip(): row["occupation_name"] for row in pq.read_table(f"{base_dir}/entity_rows.parquet").to_pylist()}
    out = []
    for row in pq.read_table(f"{base_dir}/workbook_bytes.parquet").to_pylist():
        try:
            cells, sheets = list(decode_cells(row["content"])), sheet_names(row["content"])
        except zipfile.BadZipFile:
            continue
        found = {name: next((at for at, sheet in enumerate(sheets) if sheet.strip() == name), None) for name in targets}
        if None in found.values():
            continue
        for name, at in found.items():
            grid = {(r, c): number if text is None else text for _, index, r, c, _, text, number in cells if index == at and text != ""}
            months = {}
            for c in {c for _, c in grid}:
                year, month_ = (re.search(p, str(grid.get((r, c), ""))) for r, p in ((2, r"(20\d\d)年"), (4, r"(\d{1,2})月")))
                if year and month_ and isinstance(grid[2, c], str) and isinstance(grid[4, c], str) and 1 <= int(month_[1]) <= 12:
                    months[c] = dt.date(int(year[1]), int(month_[1]), 1)
            for (r, c), value in grid.items():
                label = grid.get((r, 1))
                if c not in months or not dt.date(2013, 1, 1) <= months[c] <= dt.date(2025, 12, 1) or not isinstance(label, str):
                    continue
                code, _, rest = "\t".join(label.strip().split(None, 1)).partition("\t")
                if label.strip() in names:
                    code, rest = re.search("office_([^/]*)/", row["path"]), label.strip()
                    code = code and code[1]
                if rest in names:
                    out.append((row["path"], months[c], code, names[rest], targets[name][0], None if isinstance(value, str) else value, targets[name][1]))
    return out


@pytest.mark.parametrize("table_set", ["tiny_dir", "small_dir", "odd_dir"])
def test_delivery_becomes_observations(spark, request, table_set):
    base_dir = request.getfixturevalue(table_set)
    found = ingest_delivery(spark, base_dir)
    assert found.columns == ["path", "month", "office_code", "occupation_name", "metric_name", "value", "unit"]
    assert normalise(found.collect()) == normalise(_plain_observations(base_dir)) and found.count() > 0
    faults = {row.path for row in read_stored(spark, "delivery_faults").collect()}
    paths = set(pq.read_table(f"{base_dir}/workbook_bytes.parquet", columns=["path"])["path"].to_pylist())
    assert faults <= paths and not faults & {row.path for row in found.select("path").distinct().collect()}


def test_labels_with_and_without_office_codes(spark):
    table = cells(spark, [("p", "s", row, 1, label) for row, label in enumerate(["営業", " 0101　営業 ", "01 01 営業", "営業 計", "A B", "B", "営業営業", 7.0], 1)])
    names = entity_rows(spark, [(1, "営業 "), (2, "B"), (3, "A B"), (4, "営業 ")])
    found = {row.row: (row.label_code, row.occupation_name) for row in ct.labelled_rows(table, names).collect()}
    assert found == {1: (None, "営業 "), 2: ("0101", "営業 "), 5: (None, "A B"), 6: (None, "B")}
