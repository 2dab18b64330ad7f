"""Raw-layer jobs: typed loads of the landed tables and the streaming landing of observations."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from seriesmart.plans.search_interest import PERIOD_END, PERIOD_START
from seriesmart.sources.catalog import parquet_source, publish_view, register_parquet_table, replace_table
from seriesmart.sources.files import read_long_observations, read_wide_exports
from seriesmart.sources.tables import INDICATOR_OBS, RawTables
from seriesmart.streaming.landing import land_files
from seriesmart.streaming.merging import current_calibration, current_exports


def scan_wide_exports(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load the wide export rows with their declared schema, bound by position, into the
    ``raw_trend_exports`` table; a value of the wrong type fails the job."""
    raw = RawTables(spark, base_dir)
    return replace_table(read_wide_exports(spark, raw.path("trend_exports"), fmt="parquet"), "raw_trend_exports")


def scan_long_observations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load the long observations with their declared schema, bound by name, into the
    ``raw_indicator_obs`` table."""
    raw = RawTables(spark, base_dir)
    return replace_table(read_long_observations(spark, raw.path("indicator_obs"), fmt="parquet"), "raw_indicator_obs")


def export_files(base_dir: str) -> str:
    return f"{base_dir.rstrip('/')}/trend_exports*.parquet"


def stream_observation_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Land the observation files (``indicator_obs*.parquet`` in ``base_dir``) as they arrive, resuming
    after a stop without loss or repetition. Every folder has a landed table of its own."""
    source = f"{base_dir.rstrip('/')}/indicator_obs*.parquet"
    return land_files(spark, source, INDICATOR_OBS, f"landed_indicator_obs_{hashlib.sha1(source.encode()).hexdigest()[:12]}")


def merge_export_loads(spark: SparkSession, base_dir: str) -> DataFrame:
    """Take in the export files (``trend_exports*.parquet``) as they arrive and keep the latest load of every export
    and month in the ``current_trend_exports`` table. Only the buckets of the table that a load belongs to are
    rewritten."""
    return current_exports(spark, export_files(base_dir), "current_trend_exports")


def keep_calibration_current(spark: SparkSession, base_dir: str) -> DataFrame:
    """Take in the export files as they arrive and keep the calibrated series of their latest loads in the
    ``current_series`` table. A load renews the series of its whole family and no others."""
    raw = RawTables(spark, base_dir)
    return current_calibration(
        spark, export_files(base_dir), raw.trend_slots, raw.trend_groups, PERIOD_START, PERIOD_END, "current_series")


def external_observation_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Register the stored observations, where they are, as ``indicator_obs_files`` and, with the
    month as text, as the view ``indicator_obs_external``, which lists the files anew at each read."""
    path = RawTables(spark, base_dir).path("indicator_obs")
    register_parquet_table(spark, "indicator_obs_files", path, INDICATOR_OBS)
    columns = ", ".join(
        "date_format(month, 'yyyy-MM-dd') AS month" if name == "month" else name for name in INDICATOR_OBS.fieldNames()
    )
    return publish_view(spark, "indicator_obs_external", f"SELECT {columns} FROM {parquet_source(path)}")
