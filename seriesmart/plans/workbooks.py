"""Workbook jobs: cross-tab extraction from decoded spreadsheet cells, its checks and exports."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesmart.functions.columns import strip_outer_space
from seriesmart.operators import crosstab
from seriesmart.plans.search_interest import PERIOD_END, PERIOD_START
from seriesmart.session import output_root, store
from seriesmart.sources.catalog import replace_table
from seriesmart.sources.files import read_release_csv, write_release_csv
from seriesmart.sources.tables import WORKBOOK_BYTES, RawTables, table_path
from seriesmart.sources.xlsx import decode_contents

LOG = logging.getLogger(__name__)

#: Search keywords: new openings, active openings, openings per applicant, and the IT occupation.
SEARCH_KEYWORDS = ("新規求人", "有効求人", "有効求人倍率", "情報処理・通信技術者")
#: Hits kept per sheet by :func:`top_hits_per_sheet`.
HITS_PER_SHEET = 30


def scan_workbook_cells(spark: SparkSession, base_dir: str, on_missing: str = "error") -> DataFrame:
    """Non-empty cells of every listed workbook; absent files fail the job, which
    names them all (or, with ``on_missing="skip"``, are left out)."""
    raw = RawTables(spark, base_dir)
    return crosstab.read_cells(raw.sheet_cells, raw.workbook_files, raw.workbook_sheets, on_missing).select(
        "path", "sheet", "sheet_index", "row", "col", "address", "text", "number"
    )


def workbook_sheet_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every sheet of every listed workbook with its cell count, empty sheets included."""
    raw = RawTables(spark, base_dir)
    return crosstab.sheet_catalog(raw.workbook_files, raw.workbook_sheets, raw.sheet_cells)


def resolve_sheets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Wanted sheets matched to each listed workbook's sheets, with metric and unit."""
    raw = RawTables(spark, base_dir)
    return crosstab.resolve_sheets(raw.workbook_files, raw.workbook_sheets, raw.sheet_targets)


def suggest_sheet_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """The closest existing sheet for every wanted sheet that a workbook lacks, so that it can be mapped."""
    raw = RawTables(spark, base_dir)
    return crosstab.suggest_sheet_names(raw.workbook_files, raw.workbook_sheets, raw.sheet_targets)


def check_sheet_layout(spark: SparkSession, base_dir: str) -> DataFrame:
    """Resolved sheets whose entity label cells are missing or unexpected."""
    raw = RawTables(spark, base_dir)
    resolved = crosstab.resolve_sheets(raw.workbook_files, raw.workbook_sheets, raw.sheet_targets)
    return crosstab.layout_violations(resolved, raw.sheet_cells, raw.entity_rows)


def workbook_faults(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every fault that stops a workbook's extraction, one row per fault."""
    raw = RawTables(spark, base_dir)
    return crosstab.workbook_faults(raw.workbook_files, raw.workbook_sheets, raw.sheet_cells, raw.sheet_targets,
                                    raw.entity_rows)


def header_months(spark: SparkSession, base_dir: str) -> DataFrame:
    """Month of every sheet column from its year and month header cells."""
    return crosstab.header_months(RawTables(spark, base_dir).sheet_cells)


def extract_crosstab(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every entity-row cell of every sheet against its column month, without checks."""
    raw = RawTables(spark, base_dir)
    return crosstab.extract_crosstab(raw.sheet_cells, raw.entity_rows)


def search_cells(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cells whose text contains any search keyword, with their addresses."""
    return crosstab.search_cells(RawTables(spark, base_dir).sheet_cells, SEARCH_KEYWORDS)


def top_hits_per_sheet(spark: SparkSession, base_dir: str) -> DataFrame:
    """First thirty keyword hits per sheet, with the number of further hits."""
    hits = crosstab.search_cells(RawTables(spark, base_dir).sheet_cells, SEARCH_KEYWORDS)
    return crosstab.top_hits_per_sheet(hits, HITS_PER_SHEET)


def extracted_observations(raw: RawTables, faults: DataFrame | None = None) -> DataFrame:
    return crosstab.extract_observations(raw.workbook_files, raw.workbook_sheets, raw.sheet_cells,
                                         raw.sheet_targets, raw.entity_rows, raw.release_periods, faults)


def export_path(spark: SparkSession, name: str) -> str:
    return f"{output_root(spark)}/exports/{name}"


def ingest_workbooks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Extract observations from the workbooks after checking sheets and labels.

    Every fault is stored, with its file, in the ``workbook_faults`` table; faulty workbooks
    contribute no rows. The observations are written as one CSV folder per release and
    returned as read back from those files.
    """
    raw = RawTables(spark, base_dir)
    faults = replace_table(
        crosstab.workbook_faults(raw.workbook_files, raw.workbook_sheets, raw.sheet_cells, raw.sheet_targets,
                                 raw.entity_rows),
        "workbook_faults",
    )
    faulty = faults.select("path").distinct().count()
    if faulty:
        LOG.warning("%d workbook(s) have faults and contribute no rows; see table workbook_faults", faulty)
    path = export_path(spark, "extracted_observations")
    write_release_csv(extracted_observations(raw, faults), path)
    return read_release_csv(spark, path)


def export_release_csv(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the extracted observations as one CSV folder per release and report, per
    release, the number of data rows read back from the written files."""
    raw = RawTables(spark, base_dir)
    path = export_path(spark, "release_csv")
    write_release_csv(extracted_observations(raw), path)
    return read_release_csv(spark, path).groupBy("source_file").agg(F.count(F.lit(1)).alias("rows"))


def delivered_workbooks(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.schema(WORKBOOK_BYTES).parquet(table_path(base_dir, "workbook_bytes"))


def report_faults(faults: DataFrame, name: str) -> None:
    """Store the faults of delivered files and log how many there are."""
    count = replace_table(faults, name).count()
    if count:
        LOG.warning("%d fault(s) in delivered workbooks; see table %s", count, name)


def decode_workbooks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Non-empty cells of the workbooks delivered as bytes.

    Files that cannot be read to their end give no cells; their paths and faults replace the table
    ``unreadable_workbooks``.
    """
    cells, _, faults = decode_contents(delivered_workbooks(spark, base_dir))
    report_faults(faults, "unreadable_workbooks")
    return cells


def ingest_delivery(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly observations of every office and occupation in the workbooks delivered as bytes.

    They replace the table ``delivered_observations``. Files that cannot be read, or lack a wanted sheet, give none;
    each such fault is listed with its path in the table ``delivery_faults``.
    """
    raw = RawTables(spark, base_dir)
    cells, sheets, unreadable = decode_contents(delivered_workbooks(spark, base_dir))
    # Stored, because finding the sheets among the decoded cells reads all of these.
    resolved = store(crosstab.resolve_sheets(sheets.select("path").distinct(), sheets, raw.sheet_targets), "resolved-sheets")
    missing = resolved.filter(F.col("sheet").isNull()).select(
        "path", F.lit(crosstab.FAULT_MISSING_SHEET).alias("fault"), strip_outer_space("wanted_sheet").alias("detail"))
    report_faults(
        unreadable.select("path", F.lit("unreadable").alias("fault"), F.col("fault").alias("detail")).union(missing), "delivery_faults")
    observations = crosstab.delivered_observations(cells, resolved, raw.entity_rows, PERIOD_START, PERIOD_END)
    return replace_table(observations, "delivered_observations")
