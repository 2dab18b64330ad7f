"""File sources and sinks: wide and long observation loads, and per-release CSV exports.

Loads always declare their schema and run in ``FAILFAST`` mode, so a malformed value fails
the job instead of becoming null. Exports are distributed writes, one folder per release.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seriesmart.functions.columns import whole_number_text
from seriesmart.sources.tables import INDICATOR_OBS, TREND_EXPORTS

BYTE_ORDER_MARK = "\ufeff"
#: Column order of an exported observation file.
EXPORT_COLUMNS = ("month", "office_code", "occupation_name", "metric_name", "value", "unit", "source_file")
#: Folder-name column that keeps each release in its own folder; ``source_file`` stays in the rows.
RELEASE_FOLDER_COLUMN = "release"

_CSV_OPTIONS = {"header": "true", "sep": ",", "quote": '"', "escape": '"', "mode": "FAILFAST",
                "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def _as_list(paths) -> list[str]:
    return [paths] if isinstance(paths, str) else list(paths)


def _stored_columns(spark: SparkSession, paths, fmt: str) -> list[str]:
    """Column names of self-describing files."""
    return spark.read.format(fmt).load(_as_list(paths)).columns


def read_by_position(spark: SparkSession, paths, fmt: str, schema: T.StructType) -> DataFrame:
    """Read self-describing files whose columns have the declared types in the declared order.

    Nothing is cast: a stored column of another type fails the job.
    """
    names = _stored_columns(spark, paths, fmt)
    if len(names) != len(schema.fields):
        raise ValueError(f"expected {len(schema.fields)} columns, found {len(names)}: {names}")
    stored = T.StructType([T.StructField(name, field.dataType) for name, field in zip(names, schema.fields)])
    return spark.read.schema(stored).format(fmt).load(_as_list(paths)).toDF(*schema.fieldNames())


def read_wide_exports(spark: SparkSession, paths, fmt: str = "csv", schema: T.StructType = TREND_EXPORTS) -> DataFrame:
    """Load wide export rows, binding columns by position under a declared schema.

    Export headers hold display labels, so names are never used: for CSV the declared schema
    is enforced over the header; for self-describing formats columns are renamed by position and
    must have the declared types.
    """
    if fmt == "csv":
        return spark.read.options(**_CSV_OPTIONS).option("enforceSchema", "true").schema(schema).csv(_as_list(paths))
    return read_by_position(spark, paths, fmt, schema)


def read_long_observations(spark: SparkSession, paths, fmt: str = "csv",
                           schema: T.StructType = INDICATOR_OBS) -> DataFrame:
    """Load long observations with a declared schema bound by column name.

    For CSV the header names are checked against the schema (a byte-order mark before the first
    name is dropped by the reader); values keep their spaces. A missing column fails the job.
    """
    if fmt == "csv":
        return spark.read.options(**_CSV_OPTIONS).option("enforceSchema", "false").schema(schema).csv(_as_list(paths))
    missing = set(schema.fieldNames()) - set(_stored_columns(spark, paths, fmt))
    if missing:
        raise ValueError(f"columns missing from {paths}: {sorted(missing)}")
    return spark.read.format(fmt).schema(schema).load(_as_list(paths)).select(*schema.fieldNames())


def write_release_csv(df: DataFrame, path: str, columns: Sequence[str] = EXPORT_COLUMNS,
                      release: str = "source_file", bom: bool = True) -> None:
    """Write observations as CSV, one folder per release, replacing earlier output.

    Columns are written in the given order with one header line; dates as ``yyyy-MM-dd``;
    whole values without a decimal point; nulls as empty fields. With ``bom`` every part file
    starts with a UTF-8 byte-order mark. The release id stays a column of the rows.
    """
    def text(name: str):
        field = df.schema[name]
        if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            return whole_number_text(F.col(name))
        return F.col(name)

    header = [(BYTE_ORDER_MARK + c) if (bom and i == 0) else c for i, c in enumerate(columns)]
    out = df.select(*[text(c).alias(h) for c, h in zip(columns, header)], F.col(release).alias(RELEASE_FOLDER_COLUMN))
    (out.write.mode("overwrite").partitionBy(RELEASE_FOLDER_COLUMN)
        .option("header", "true").option("dateFormat", "yyyy-MM-dd").option("escape", '"')
        .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
        .option("encoding", "UTF-8").csv(path))


def read_release_csv(spark: SparkSession, path: str, schema: T.StructType = INDICATOR_OBS) -> DataFrame:
    """Read back an export written by :func:`write_release_csv`, typed by the declared schema."""
    df = spark.read.options(**_CSV_OPTIONS).option("enforceSchema", "true").schema(schema).csv(path)
    return df.select(*schema.fieldNames())
