"""Declared schemas of the raw tables and a typed Parquet loader.

Nothing is inferred: every scan passes a ``StructType``, so a file whose column has another
type fails the job instead of silently turning values into nulls, and Catalyst can prune
columns and push filters into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S, _L, _I, _D, _DT, _TS, _B = (
    T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType(), T.DateType(), T.TimestampType(), T.BooleanType()
)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, kind, True) for name, kind in fields])


#: Wide search-interest export rows: one row per export group and month, series bound by position.
TREND_EXPORTS = _schema(
    ("export_id", _L), ("month", _DT), ("v1", _L), ("v2", _L), ("v3", _L), ("v4", _L), ("v5", _L), ("loaded_at", _TS)
)
#: One row per export group: its calibration family, role and anchor series.
TREND_GROUPS = _schema(
    ("export_id", _L), ("family_id", _L), ("role", _S), ("anchor_keyword", _S), ("geo", _S),
    ("file_name", _S), ("header", T.ArrayType(_S)), ("fetched_at", _TS),
)
#: Label lookup: one row per labelled header column of an export.
TREND_SLOTS = _schema(("export_id", _L), ("slot", _I), ("keyword", _S), ("keyword_type", _S))
#: Long labour-market observations, one row per release, month, office, occupation and metric.
INDICATOR_OBS = _schema(
    ("month", _DT), ("office_code", _S), ("occupation_name", _S), ("metric_name", _S),
    ("value", _D), ("unit", _S), ("source_file", _S),
)
#: Release manifest: the inclusive period each release is trusted for.
RELEASE_PERIODS = _schema(
    ("release_id", _S), ("start_month", _DT), ("end_month", _DT), ("published_on", _DT), ("note", _S)
)
#: Metric attributes: English column label, unit and yearly aggregation method.
METRIC_MASTER = _schema(("metric_name", _S), ("metric_label", _S), ("unit", _S), ("aggregation_method", _S))
#: Listed spreadsheet files with the release and office they belong to.
WORKBOOK_FILES = _schema(
    ("path", _S), ("release_id", _S), ("office_code", _S), ("year", _L), ("byte_size", _L), ("modified_at", _TS)
)
#: Every sheet of every workbook, empty sheets included.
WORKBOOK_SHEETS = _schema(("path", _S), ("sheet", _S), ("sheet_index", _I))
#: Non-empty cells of every sheet, with cached values in place of formulas.
SHEET_CELLS = _schema(
    ("path", _S), ("sheet", _S), ("sheet_index", _I), ("row", _I), ("col", _I),
    ("address", _S), ("text", _S), ("number", _D),
)
#: Delivered workbooks, each a whole .xlsx file.
WORKBOOK_BYTES = _schema(("path", _S), ("content", T.BinaryType()))
#: Wanted sheets and the metric and unit each one holds.
SHEET_TARGETS = _schema(("wanted_sheet", _S), ("metric_name", _S), ("unit", _S))
#: Cross-tab layout: the occupation label expected in column A of each entity row.
ENTITY_ROWS = _schema(("row", _I), ("occupation_name", _S))

SCHEMAS: dict[str, T.StructType] = {
    "trend_exports": TREND_EXPORTS,
    "trend_groups": TREND_GROUPS,
    "trend_slots": TREND_SLOTS,
    "indicator_obs": INDICATOR_OBS,
    "release_periods": RELEASE_PERIODS,
    "metric_master": METRIC_MASTER,
    "workbook_files": WORKBOOK_FILES,
    "workbook_sheets": WORKBOOK_SHEETS,
    "sheet_cells": SHEET_CELLS,
    "sheet_targets": SHEET_TARGETS,
    "entity_rows": ENTITY_ROWS,
}

#: Every raw table, in the order they are reported.
RAW_TABLES = tuple(SCHEMAS)


def table_path(base_dir: str, name: str) -> str:
    """Location of a raw table under a folder holding one ``<name>.parquet`` per table."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Scan one raw table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


class RawTables:
    """Typed access to the raw tables under one folder: ``RawTables(spark, d).trend_exports``."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.base_dir, name)
        raise AttributeError(name)

    def path(self, name: str) -> str:
        return table_path(self.base_dir, name)
