"""Decode ``.xlsx`` workbooks into the cell table, in parallel on executors.

Spark's ``binaryFile`` source hands each task whole files; a small decoder built on ``zipfile``
and ``xml.etree`` turns each workbook into one row per non-empty cell (cached values in place of
formulas) inside ``mapInPandas`` or ``mapInArrow``, so files decode in parallel and only Arrow batches cross the
JVM boundary. Files on disk decode one per task; workbooks delivered as bytes decode sheet by sheet.

The decoder follows the workbook's relationships to its sheet parts and reads shared, inline and
rich-text strings, skipping phonetic (``rPh``) runs. Sheet and row selections let a caller read
only what it needs, since Spark cannot push filters into the decoder.
"""

from __future__ import annotations

import gzip
import io
import math
import posixpath
import struct
import zipfile
import zlib
from functools import lru_cache
from typing import Iterable, Iterator
from xml.etree import ElementTree as ET

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seriesmart.operators.crosstab import read_cells
from seriesmart.session import store
from seriesmart.sources.tables import SHEET_CELLS, WORKBOOK_SHEETS

_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"
_ROW, _CELL, _INLINE, _VALUE = (f"{_MAIN}{name}" for name in ("row", "c", "is", "v"))


def column_number(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch.upper()) - 64)
    return n


def column_letters(n: int) -> str:
    out = ""
    while n:
        n, rem = divmod(n - 1, 26)
        out = chr(65 + rem) + out
    return out


def _split_ref(ref: str) -> tuple[int, int]:
    i = 0
    while i < len(ref) and ref[i].isalpha():
        i += 1
    return int(ref[i:]), column_number(ref[:i])


def _text_of(node) -> str:
    """Text of a string item: plain ``t`` or rich-text runs, phonetic runs skipped."""
    parts = []
    for child in node:
        if child.tag == f"{_MAIN}t":
            parts.append(child.text or "")
        elif child.tag == f"{_MAIN}r":
            for t in child.iter(f"{_MAIN}t"):
                parts.append(t.text or "")
    return "".join(parts)


def _sheet_parts(zf: zipfile.ZipFile) -> list[tuple[str, str]]:
    """(sheet name, part path) in workbook order."""
    workbook = ET.fromstring(zf.read("xl/workbook.xml"))
    rels = ET.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
    targets = {r.get("Id"): r.get("Target") for r in rels.iter(f"{_PKG_REL}Relationship")}
    out = []
    for sheet in workbook.iter(f"{_MAIN}sheet"):
        target = targets.get(sheet.get(f"{_REL}id"), "")
        part = target.lstrip("/") if target.startswith("/") else posixpath.normpath(posixpath.join("xl", target))
        out.append((sheet.get("name"), part))
    return out


def _shared_strings(zf: zipfile.ZipFile) -> list[str]:
    try:
        data = zf.read("xl/sharedStrings.xml")
    except KeyError:
        return []
    return [_text_of(si) for si in ET.fromstring(data).iter(f"{_MAIN}si")]


def sheet_names(content: bytes) -> list[str]:
    """Sheet names of a workbook in their stored order."""
    with zipfile.ZipFile(io.BytesIO(content)) as zf:
        return [name for name, _ in _sheet_parts(zf)]


def decode_cells(content: bytes, sheets: Iterable[str] | None = None,
                 rows: Iterable[int] | None = None) -> Iterator[tuple]:
    """Yield (sheet, sheet_index, row, col, address, text, number) for every non-empty cell.

    ``sheets`` and ``rows`` optionally restrict the sheets and rows decoded.
    """
    wanted_sheets = set(sheets) if sheets is not None else None
    wanted_rows = set(rows) if rows is not None else None
    with zipfile.ZipFile(io.BytesIO(content)) as zf:
        shared = _shared_strings(zf)
        for index, (name, part) in enumerate(_sheet_parts(zf)):
            if wanted_sheets is not None and name not in wanted_sheets:
                continue
            try:
                data = zf.open(part)
            except KeyError:
                continue
            with data:
                for cells in _decode_sheet(data, shared, wanted_rows):
                    yield from ((name, index, *cell) for cell in cells)


@lru_cache(1 << 14)
def _column(letters: str) -> tuple[int, str]:
    """Number and upper-case letters of a column."""
    number = column_number(letters)
    return number, column_letters(number)


def _decode_sheet(stream, shared: list[str], wanted_rows: set[int] | None = None) -> Iterator[list[tuple]]:
    """The non-empty cells of each row as (row, col, address, text, number).

    Whole rows are taken at a time, since most cells of a formatted sheet are empty and need no look of their own.
    """
    row_number = 0
    for _, elem in ET.iterparse(stream):
        if elem.tag != _ROW:
            continue
        row_number, col_number = int(elem.get("r") or row_number + 1), 0
        cells = []
        for cell in elem.iter(_CELL):
            if ref := cell.get("r"):
                letters = ref.rstrip("0123456789")
                if letters.isalpha() and len(letters) < len(ref):
                    row_number, (col_number, letters) = int(ref[len(letters):]), _column(letters)
                else:
                    row_number, col_number = _split_ref(ref)
                    letters = column_letters(col_number)
            else:
                col_number += 1
                letters = column_letters(col_number)
            if len(cell) and (wanted_rows is None or row_number in wanted_rows):
                value = _cell_value(cell, shared)
                if value is not None:
                    cells.append((row_number, col_number, f"{letters}{row_number}", *value))
        elem.clear()
        yield cells


def _cell_value(elem, shared: list[str]):
    kind = elem.get("t", "n")
    if kind == "inlineStr":
        node = elem.find(_INLINE)
        return None if node is None else (_text_of(node), None)
    v = elem.find(_VALUE)
    if v is None or v.text is None:
        return None
    raw = v.text
    if kind == "s":
        return shared[int(raw)], None
    if kind in ("str", "e", "d"):
        return raw, None
    if kind == "b":
        return None, float(raw == "1")
    return None, float(raw)


def _binary_files(spark: SparkSession, paths) -> DataFrame:
    """Whole files under ``paths``: a file, a glob, or a folder searched recursively for .xlsx."""
    reader = spark.read.format("binaryFile")
    if isinstance(paths, str) and not any(ch in paths for ch in "*?[") and not paths.endswith(".xlsx"):
        reader = reader.option("recursiveFileLookup", "true").option("pathGlobFilter", "*.xlsx")
    return reader.load(paths).select("path", "content")


def _strip_root(path: str, root: str | None) -> str:
    if root and path.startswith(root):
        return path[len(root):].lstrip("/")
    return path


def read_workbook_cells(spark: SparkSession, paths, root: str | None = None, sheets: Iterable[str] | None = None,
                        rows: Iterable[int] | None = None, chunk_rows: int = 100_000) -> DataFrame:
    """One row per non-empty cell of every workbook under ``paths``, decoded on executors.

    ``root`` is removed from the start of each file's path (Spark lists qualified paths such as
    ``file:/data/wb/a.xlsx``), so that paths match a file listing relative to it. Files that do
    not exist are absent from the result.
    """
    sheet_list = list(sheets) if sheets is not None else None
    row_list = list(rows) if rows is not None else None
    columns = SHEET_CELLS.fieldNames()

    def frame(rows):
        return pd.DataFrame(rows, columns=columns).astype({"sheet_index": "int32", "row": "int32", "col": "int32"})

    def decode(batches):
        # Cells are handed on in chunks, so a very large workbook never sits whole in memory
        # as Python rows.
        for batch in batches:
            out = []
            for path, content in zip(batch["path"], batch["content"]):
                rel = _strip_root(path, root)
                for cell in decode_cells(content, sheet_list, row_list):
                    out.append((rel, *cell))
                    if len(out) >= chunk_rows:
                        yield frame(out)
                        out = []
            yield frame(out)

    return _binary_files(spark, paths).mapInPandas(decode, SHEET_CELLS)


def read_workbook_sheets(spark: SparkSession, paths, root: str | None = None) -> DataFrame:
    """Every sheet of every workbook under ``paths`` with its position, empty sheets included.

    Only the workbook index part is parsed, not the sheets themselves.
    """
    def listing(batches):
        for batch in batches:
            out = []
            for path, content in zip(batch["path"], batch["content"]):
                rel = _strip_root(path, root)
                out.extend((rel, name, i) for i, name in enumerate(sheet_names(content)))
            yield pd.DataFrame(out, columns=WORKBOOK_SHEETS.fieldNames()).astype({"sheet_index": "int32"})

    return _binary_files(spark, paths).mapInPandas(listing, WORKBOOK_SHEETS)


def read_listed_workbooks(spark: SparkSession, files: DataFrame, folder: str, root: str,
                          on_missing: str = "error") -> DataFrame:
    """Cells of the workbooks listed in ``files`` (a table with a ``path`` column relative to
    ``root``), decoded from the files under ``folder``.

    Listed files that are not found are absent: by default the job fails naming them; with
    ``on_missing="skip"`` they are left out. Unlisted files are not returned. The listing is
    matched with a semi join, so paths never gather on the driver.
    """
    sheets = read_workbook_sheets(spark, folder, root=root)
    return read_cells(read_workbook_cells(spark, folder, root=root), files, sheets, on_missing)


#: What reading a damaged archive, sheet or shared-string number raises.
UNREADABLE = (
    zipfile.BadZipFile, zlib.error, ET.ParseError, EOFError, OSError, LookupError, ValueError, NotImplementedError, struct.error
)
DECODED = T.StructType([*SHEET_CELLS.fields, T.StructField("fault", T.StringType())])
SHEET_ITEMS = T.StructType([
    T.StructField("path", T.StringType()), T.StructField("sheet", T.StringType()), T.StructField("sheet_index", T.IntegerType()),
    T.StructField("part", T.BinaryType()), T.StructField("strings", T.BinaryType()), T.StructField("fault", T.StringType()),
])
_ARROW_TYPES = {"string": pa.string(), "int": pa.int32(), "double": pa.float64(), "binary": pa.binary()}
#: Compressed bytes of sheets that one task decodes, one sheet after the other.
TASK_BYTES = 32 << 20


def _packed(content: bytes, info: zipfile.ZipInfo) -> bytes:
    """A part of an archive as a gzip stream, without inflating it."""
    name, extra = struct.unpack_from("<HH", content, info.header_offset + 26)
    start = info.header_offset + 30 + name + extra
    data = content[start:start + info.compress_size]
    if info.compress_type == zipfile.ZIP_STORED:
        deflate = zlib.compressobj(1, wbits=-15)
        data = deflate.compress(data) + deflate.flush()
    elif info.compress_type != zipfile.ZIP_DEFLATED:
        raise NotImplementedError(f"compression {info.compress_type}")
    return b"\x1f\x8b\x08" + bytes(6) + b"\xff" + data + struct.pack("<II", info.CRC, info.file_size & 0xFFFFFFFF)


def sheet_items(content: bytes | None) -> list[tuple[str, int, bytes, bytes | None]]:
    """(sheet, sheet_index, sheet part, shared strings) of a workbook, the parts as gzip streams."""
    content = content or b""
    with zipfile.ZipFile(io.BytesIO(content)) as zf:
        infos = {info.filename: info for info in zf.infolist()}
        strings = infos.get("xl/sharedStrings.xml")
        packed = None if strings is None else _packed(content, strings)
        return [(name, index, _packed(content, infos[part]), packed) for index, (name, part) in enumerate(_sheet_parts(zf))]


def decode_item(part: bytes, strings: bytes | None) -> Iterator[list[tuple]]:
    """The non-empty cells of each row of one sheet, without empty texts."""
    shared = []
    if strings is not None:
        with gzip.open(io.BytesIO(strings)) as stream:
            shared = [_text_of(item) for item in ET.parse(stream).getroot().iter(f"{_MAIN}si")]
    with gzip.open(io.BytesIO(part)) as stream:
        for cells in _decode_sheet(stream, shared):
            yield [cell for cell in cells if cell[3] != ""]


def decode_contents(contents: DataFrame, chunk_rows: int = 100_000) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Cells, sheets and faults of the workbooks in ``contents`` (path, content), from one pass.

    Archives are first taken apart into their sheets, still compressed. The sheets are dealt out by
    themselves, so that a file with very large sheets keeps several tasks busy, and a task decodes one at a
    time. ``faults`` has the path and fault of each file that cannot be read to its end; such files give no
    cells and no sheets. ``sheets`` includes the empty ones.
    """
    def take_apart(batches):
        for batch in batches:
            for at in range(batch.num_rows):
                path, content = (column[at].as_py() for column in batch.columns)
                try:
                    rows = [(path, *item, None) for item in sheet_items(content)]
                except UNREADABLE as error:
                    rows = [(path, None, None, None, None, _fault(error))]
                yield _batch(rows, SHEET_ITEMS)

    def decode(batches):
        # Many small sheets share a batch, and a large one is spread over several.
        rows = []
        for batch in batches:
            for at in range(batch.num_rows):
                path, sheet, index, part, strings, fault = (column[at].as_py() for column in batch.columns)
                if fault is not None:
                    rows.append((path, *[None] * 7, fault))
                    continue
                # One row stands for the sheet itself.
                rows.append((path, sheet, index, *[None] * 6))
                try:
                    for cells in decode_item(part, strings):
                        rows += [(path, sheet, index, *cell, None) for cell in cells]
                        if len(rows) >= chunk_rows:
                            yield _batch(rows, DECODED)
                            rows = []
                except UNREADABLE as error:
                    rows.append((path, *[None] * 7, f"{sheet}: {_fault(error)}"))
        yield _batch(rows, DECODED)

    spark = contents.sparkSession
    items = store(contents.select("path", "content").mapInArrow(take_apart, SHEET_ITEMS), "workbook-sheets")
    size = items.agg(F.sum(F.octet_length("part"))).first()[0] or 0
    tasks = max(2 * spark.sparkContext.defaultParallelism, math.ceil(size / TASK_BYTES))
    decoded = store(items.repartition(tasks, "path", "sheet_index").mapInArrow(decode, DECODED), "decoded-workbooks")
    faults = decoded.filter("fault IS NOT NULL").groupBy("path").agg(F.min("fault").alias("fault"))
    sound = decoded.join(faults, "path", "left_anti")
    return (
        sound.filter(F.col("row").isNotNull()).select(*SHEET_CELLS.fieldNames()),
        sound.filter(F.col("row").isNull()).select("path", "sheet", "sheet_index"), faults,
    )


def _batch(rows: list[tuple], schema: T.StructType) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [()] * len(schema)
    arrays = [pa.array(column, _ARROW_TYPES[field.dataType.simpleString()]) for column, field in zip(columns, schema)]
    return pa.RecordBatch.from_arrays(arrays, names=schema.names)


def _fault(error: Exception) -> str:
    return f"{type(error).__name__}: {error}"
