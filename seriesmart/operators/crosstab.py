"""Spreadsheet cross-tabs as tables: sheet resolution, layout checks, header months, extraction
and keyword search over a table of decoded cells (one row per non-empty cell).

Every step is a join or aggregate over the cell table, so workbooks are processed in parallel
and one very large workbook is spread over many tasks by its cells. Configuration tables (wanted
sheets, entity rows) may have any size; Spark broadcasts them when they are small.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seriesmart.functions.columns import MONTH_PATTERN, YEAR_PATTERN, month_from_headers, strip_outer_space
from seriesmart.operators.reshape import deal_out, rows_as_array, within

#: Sheet rows holding the year and month headings, and the column holding entity labels.
YEAR_ROW, MONTH_ROW, LABEL_COL = 2, 4, 1

FAULT_MISSING_FILE, FAULT_MISSING_SHEET, FAULT_WRONG_LABEL = "missing_file", "missing_sheet", "wrong_label"


def listed_cells(cells: DataFrame, files: DataFrame) -> DataFrame:
    """Cells of listed files only."""
    return cells.join(files.select("path"), "path", "left_semi")


def absent_files(files: DataFrame, present: DataFrame) -> DataFrame:
    """Listed paths that have no row in ``present`` (a table with a ``path`` column)."""
    return files.select("path").join(present.select("path"), "path", "left_anti")


def read_cells(cells: DataFrame, files: DataFrame, sheets: DataFrame, on_missing: str = "error") -> DataFrame:
    """Non-empty cells of every listed workbook.

    A listed file without sheets is absent; one with only empty sheets is present. With
    ``on_missing="error"`` the job fails naming every absent file; with ``"skip"`` they are left out.
    """
    if on_missing not in ("error", "skip"):
        raise ValueError("on_missing must be 'error' or 'skip'")
    if on_missing == "error":
        named = [row.path for row in absent_files(files, sheets).orderBy("path").toLocalIterator()]
        if named:
            raise FileNotFoundError(f"{len(named)} listed workbook(s) are absent: {named}")
    return listed_cells(cells, files)


def sheet_catalog(files: DataFrame, sheets: DataFrame, cells: DataFrame) -> DataFrame:
    """Every sheet of every listed workbook with its number of cells, empty sheets included.

    Cells are counted per sheet before the join, so the join sees one row per sheet.
    """
    counts = cells.groupBy("path", "sheet").agg(F.count(F.lit(1)).alias("cell_count"))
    listed = sheets.join(files.select("path"), "path", "left_semi")
    return listed.join(counts, ["path", "sheet"], "left").select(
        "path", "sheet", "sheet_index", F.coalesce(F.col("cell_count"), F.lit(0).cast("long")).alias("cell_count")
    )


def resolve_sheets(files: DataFrame, sheets: DataFrame, targets: DataFrame) -> DataFrame:
    """Match each wanted sheet to each listed workbook's sheets after stripping outer white
    space on both sides; the matching sheet with the lowest index wins. One row per listed file
    with sheets and per wanted sheet; ``sheet`` and ``sheet_index`` are null without a match."""
    listed = sheets.join(files.select("path"), "path", "left_semi")
    target_df = targets.select("wanted_sheet", strip_outer_space("wanted_sheet").alias("_wanted_key"))
    matches = listed.select("path", "sheet", "sheet_index", strip_outer_space("sheet").alias("_wanted_key")).join(
        target_df, "_wanted_key"
    ).groupBy("path", "wanted_sheet").agg(
        F.min_by("sheet", "sheet_index").alias("sheet"), F.min("sheet_index").alias("sheet_index")
    )
    wanted = rows_as_array(targets.select("wanted_sheet", "metric_name", "unit"))
    per_file = listed.select("path").distinct().select("path", F.inline(wanted))
    return per_file.join(matches, ["path", "wanted_sheet"], "left").select(
        "path", "wanted_sheet", "sheet", "sheet_index", "metric_name", "unit"
    )


def suggest_sheet_names(files: DataFrame, sheets: DataFrame, targets: DataFrame) -> DataFrame:
    """The closest existing sheet of the same file for every wanted sheet that a workbook lacks.

    Names are compared without outer white space, by the fewest characters to insert, delete or replace. Of
    equally close sheets, the first in the workbook is named. Nothing is renamed or resolved by it.
    """
    missing = resolve_sheets(files, sheets, targets).filter(F.col("sheet").isNull()).select(
        "path", strip_outer_space("wanted_sheet").alias("wanted_sheet")
    )
    distance = F.levenshtein(strip_outer_space("sheet"), F.col("wanted_sheet"))
    closest = missing.join(sheets, "path").groupBy("path", "wanted_sheet").agg(
        F.min(F.struct(distance.alias("distance"), "sheet_index", "sheet")).alias("closest")
    )
    return closest.select("path", "wanted_sheet", F.col("closest.sheet").alias("closest_sheet"), "closest.distance")


def layout_violations(resolved: DataFrame, cells: DataFrame, entity_rows: DataFrame,
                      label_col: int = LABEL_COL) -> DataFrame:
    """Resolved sheets whose entity label cell is missing, numeric, or holds, once stripped,
    another label than expected. ``found`` is the cell text as stored, null when missing or
    numeric."""
    expected = rows_as_array(entity_rows.select("row", F.col("occupation_name").alias("expected")))
    checked = resolved.filter(F.col("sheet").isNotNull()).select("path", "sheet").distinct().select(
        "path", "sheet", F.inline(expected)
    )
    labels = cells.filter(F.col("col") == label_col).select(
        "path", "sheet", "row", F.col("text").alias("found"))
    joined = checked.join(labels, ["path", "sheet", "row"], "left")
    bad = F.col("found").isNull() | (strip_outer_space("found") != strip_outer_space("expected"))
    return joined.filter(bad).select("path", "sheet", "row", "expected", "found")


def workbook_faults(files: DataFrame, sheets: DataFrame, cells: DataFrame, targets: DataFrame,
                    entity_rows: DataFrame) -> DataFrame:
    """Every fault that stops a workbook's extraction: ``missing_file`` (a listed file without
    sheets), ``missing_sheet`` (a wanted sheet no sheet matches; ``sheet`` is its stripped name)
    and ``wrong_label`` (a resolved sheet and entity row whose label is wrong)."""
    missing_files = absent_files(files, sheets).select(
        "path", F.lit(FAULT_MISSING_FILE).alias("fault"), F.lit(None).cast("string").alias("sheet"),
        F.lit(None).cast("int").alias("row"))
    resolved = resolve_sheets(files, sheets, targets)
    missing_sheets = resolved.filter(F.col("sheet").isNull()).select(
        "path", F.lit(FAULT_MISSING_SHEET).alias("fault"), strip_outer_space("wanted_sheet").alias("sheet"),
        F.lit(None).cast("int").alias("row"))
    wrong = layout_violations(resolved, cells, entity_rows).select(
        "path", F.lit(FAULT_WRONG_LABEL).alias("fault"), "sheet", "row")
    return missing_files.unionByName(missing_sheets).unionByName(wrong)


def header_months(cells: DataFrame, year_row: int = YEAR_ROW, month_row: int = MONTH_ROW,
                  year_pattern: str = YEAR_PATTERN, month_pattern: str = MONTH_PATTERN) -> DataFrame:
    """Month of every sheet column that has a year-row or month-row cell.

    Only the two header rows are read (the filter reaches the Parquet scan). A numeric or
    missing header gives a null text; a merged heading is not carried to the right.
    """
    headers = cells.filter(F.col("row").isin(year_row, month_row))
    texts = headers.groupBy("path", "sheet", "col").agg(
        F.max(F.when(F.col("row") == year_row, F.col("text"))).alias("year_text"),
        F.max(F.when(F.col("row") == month_row, F.col("text"))).alias("month_text"),
    )
    return texts.select(
        "path", "sheet", "col", "year_text", "month_text",
        month_from_headers(F.col("year_text"), F.col("month_text"), year_pattern, month_pattern).alias("month"),
    )


def _at_entity_rows(cells: DataFrame, entity_rows: DataFrame) -> DataFrame:
    """Cells of the entity rows with the label expected there."""
    return cells.join(entity_rows.select("row", "occupation_name"), "row")


def extract_crosstab(cells: DataFrame, entity_rows: DataFrame, months: DataFrame | None = None) -> DataFrame:
    """Every cell at an entity row and a month column as a long observation, unchecked.

    ``occupation_name`` is the label expected for the row, not the cell's text.
    """
    months = header_months(cells) if months is None else months
    at_rows = _at_entity_rows(cells, entity_rows)
    dated = at_rows.join(months.filter(F.col("month").isNotNull()).select("path", "sheet", "col", "month"),
                         ["path", "sheet", "col"])
    return dated.select("path", "sheet", "row", "col", "occupation_name", "month", "number", "text")


def extract_observations(files: DataFrame, sheets: DataFrame, cells: DataFrame, targets: DataFrame,
                         entity_rows: DataFrame, manifest: DataFrame, faults: DataFrame | None = None) -> DataFrame:
    """Monthly observations from the resolved sheets of fault-free workbooks, each limited to its
    release's trusted period. Text in a value cell gives a null value.

    All that is known of a sheet's columns is put together first, so the cells are shuffled once at most, and by
    sheet: they compress best side by side. The join keeps the columns of sheets in memory and needs no sorting of cells.
    Parts are sized by the number of cells, since writers sort them by release: a task then sorts in memory. With many
    parts, a task also holds all cells that it deals out, so these carry numbers in place of sheet and occupation names."""
    faults = workbook_faults(files, sheets, cells, targets, entity_rows) if faults is None else faults
    resolved = resolve_sheets(files, sheets, targets).filter(F.col("sheet").isNotNull())
    # The names of wanted sheets differ in outer white space only, so they are few; their numbers take less room than they do.
    names = F.broadcast(resolved.agg(F.array_sort(F.collect_set("sheet")).alias("names")).select(F.posexplode("names").alias("sheet_no", "sheet")))
    good = resolved.join(faults.select("path"), "path", "left_anti").join(names, "sheet").select("path", "sheet", "sheet_no", "metric_name", "unit")
    months = header_months(cells).filter(F.col("month").isNotNull()).select("path", "sheet", "col", "month")
    file_info = files.select("path", F.col("release_id").alias("source_file"), "office_code")
    periods = manifest.select(F.col("release_id").alias("source_file"), "start_month", "end_month")
    dated = months.join(good, ["path", "sheet"]).join(file_info, "path").join(periods, "source_file")
    trusted = dated.filter(F.col("month").between(F.col("start_month"), F.col("end_month")) & F.col("col").isNotNull())
    headings = F.collect_list(F.struct("month", "office_code", "metric_name", "unit", "source_file")).alias("headings")
    count = cells.count()
    by_sheet = ["path", "sheet_no"]
    columns = deal_out(trusted, by_sheet, count).groupBy(*by_sheet, "col").agg(headings).groupBy(*by_sheet).agg(
        F.map_from_entries(F.collect_list(F.struct("col", "headings"))).alias("columns"))
    values = cells.join(names, "sheet").join(entity_rows.select("row"), "row", "left_semi").select(*by_sheet, "row", "col", "number")
    dated_values = deal_out(values, by_sheet, count).join(columns.hint("shuffle_hash"), by_sheet).select(
        "row", "number", F.inline(F.try_element_at("columns", F.col("col"))))
    found = _at_entity_rows(dated_values, F.broadcast(entity_rows))
    return found.select(
        "month", "office_code", "occupation_name", "metric_name", F.col("number").alias("value"), "unit", "source_file"
    )


def labelled_rows(cells: DataFrame, occupations: DataFrame, label_col: int = LABEL_COL) -> DataFrame:
    """The rows labelled with an occupation, alone or after an office code, wherever they stand.

    Returns path, sheet, row, ``occupation_name`` as in ``occupations``, and ``label_code``, null if the label is
    the occupation alone.
    """
    label = strip_outer_space("text")
    code, name = r"(?sU)^([^\s\x1c-\x1f]+)[\s\x1c-\x1f]+(.+)$", "_name"
    readings = F.array(
        F.struct(F.lit(None).cast("string").alias("label_code"), label.alias(name)),
        F.struct(F.regexp_extract(label, code, 1).alias("label_code"), F.regexp_extract(label, code, 2).alias(name)),
    )
    read = cells.filter((F.col("col") == label_col) & F.col("text").isNotNull()).select("path", "sheet", "row", F.inline(readings))
    known = occupations.groupBy(strip_outer_space("occupation_name").alias(name)).agg(F.min("occupation_name").alias("occupation_name"))
    # A label that is an occupation as a whole is not read as a code and another occupation.
    return read.join(known, name).groupBy("path", "sheet", "row").agg(
        F.min(F.struct(F.col("label_code").isNotNull().alias("coded"), "label_code", "occupation_name")).alias("found")
    ).select("path", "sheet", "row", "found.occupation_name", "found.label_code")


def delivered_observations(cells: DataFrame, resolved: DataFrame, occupations: DataFrame, start, end) -> DataFrame:
    """Monthly observations from the cells of resolved sheets, whatever the rows and files they stand in.

    ``resolved`` is the result of :func:`resolve_sheets`; files that lack a wanted sheet give no rows. The office is the
    one of the row's label, else the one in the path behind ``office_``. Text in a value cell gives a null value.
    """
    lacking = resolved.filter(F.col("sheet").isNull()).select("path")
    wanted = resolved.join(lacking, "path", "left_anti").select("path", "sheet", "metric_name", "unit")
    # Headings and labels are few beside the cells, so they are matched with the wanted sheets before the cells meet them.
    columns = within(header_months(cells), start, end).join(wanted, ["path", "sheet"]).select(
        "path", "sheet", "col", "month", "metric_name", "unit")
    rows = labelled_rows(cells, occupations).join(wanted, ["path", "sheet"], "left_semi")
    office = r"office_([^/]*)/"
    path_code = F.when(F.col("path").rlike(office), F.regexp_extract("path", office, 1))
    values = cells.select("path", "sheet", "row", "col", F.col("number").alias("value"))
    return values.join(rows.hint("shuffle_hash"), ["path", "sheet", "row"]).join(columns.hint("shuffle_hash"), ["path", "sheet", "col"]).select(
        "path", "month", F.coalesce("label_code", path_code).alias("office_code"), "occupation_name", "metric_name", "value", "unit"
    )


def search_cells(cells: DataFrame, keywords: Sequence[str]) -> DataFrame:
    """Cells whose text contains any keyword as a literal, case- and width-sensitive substring;
    one row per cell however many keywords it holds."""
    condition = F.lit(False)
    for k in keywords:
        condition = condition | F.col("text").contains(k)
    return cells.filter(F.coalesce(condition, F.lit(False))).select("path", "sheet", "address", "row", "col", "text")


def top_hits_per_sheet(hits: DataFrame, n: int = 30) -> DataFrame:
    """The first ``n`` hits of each sheet in row-major order, with the number left out.

    The rank filter is planned as a per-partition group limit before the shuffle, and the
    per-sheet totals are a separate partial aggregate, so a sheet with very many hits is not
    sorted whole in one task.
    """
    order = Window.partitionBy("path", "sheet").orderBy("row", "col")
    ranked = hits.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= n)
    totals = hits.groupBy("path", "sheet").agg(F.count(F.lit(1)).alias("_total"))
    more = F.greatest(F.col("_total") - F.lit(n), F.lit(0)).cast("long")
    return ranked.join(totals, ["path", "sheet"]).select(
        "path", "sheet", "address", "row", "col", "text", "rank", more.alias("more")
    )
