"""Keep tables current as export loads arrive: a later load of a month replaces the earlier one.

Arriving files are read as a stream. Each batch rewrites only the buckets that its rows belong to. A batch that was cut
short runs again with the same number and from the same state, so no row is lost or counts twice.
"""

from __future__ import annotations

import hashlib
from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesmart.operators.calibration import calibrate, stage_series
from seriesmart.operators.reshape import latest_rows
from seriesmart.session import output_root, scratch_path
from seriesmart.sources.buckets import BucketedTable, bucket_of
from seriesmart.sources.layers import CALIBRATED_SERIES
from seriesmart.sources.tables import TREND_EXPORTS
from seriesmart.streaming.landing import ANY_AGE

EXPORT_KEY = ["export_id", "month"]


def table_folder(spark: SparkSession, name: str, source: str) -> str:
    """Folder of what is kept of ``source`` under ``name``; the same in every run, so that a run goes on from the last."""
    return f"{output_root(spark)}/current/{name}/{hashlib.sha1(source.encode('utf-8')).hexdigest()[:16]}"


def merge_files(spark: SparkSession, source: str, folder: str, merge: Callable[[DataFrame, int], None],
                max_files_per_trigger: int = 1000) -> None:
    """Call ``merge(rows, number)`` for every batch of export rows that has arrived since the last run."""

    def run(batch: DataFrame, number: int) -> None:
        # Stored once, so that its plan is that of a table in the caller's session.
        path = scratch_path(spark, "arrived")
        batch.write.parquet(path)
        merge(spark.read.schema(TREND_EXPORTS).parquet(path), number)

    reader = spark.readStream.schema(TREND_EXPORTS).options(maxFilesPerTrigger=max_files_per_trigger, maxFileAge=ANY_AGE)
    query = (
        reader.parquet(source).writeStream.foreachBatch(run).option("checkpointLocation", f"{folder}/checkpoint")
        .trigger(availableNow=True).start()
    )
    query.awaitTermination()


def touched_buckets(rows: DataFrame, bucket) -> list[int]:
    return [row["bucket"] for row in rows.select(bucket.alias("bucket")).distinct().collect()]


def current_exports(spark: SparkSession, source: str, name: str, max_files_per_trigger: int = 1000) -> DataFrame:
    """The table ``name`` with the latest load of every export and month that has arrived under ``source``."""
    folder = table_folder(spark, name, source)
    table, bucket = BucketedTable(spark, name, folder, TREND_EXPORTS), bucket_of("export_id")

    def merge(rows: DataFrame, number: int) -> None:
        touched = touched_buckets(rows, bucket)
        table.write(latest_rows(table.read(touched, number).union(rows), EXPORT_KEY), bucket, touched, number)

    merge_files(spark, source, folder, merge, max_files_per_trigger)
    return table.publish()


def current_calibration(spark: SparkSession, source: str, slots: DataFrame, groups: DataFrame, start, end, name: str,
                        max_files_per_trigger: int = 1000) -> DataFrame:
    """The table ``name`` with the series calibrated from the latest loads that have arrived under ``source``.

    A load can change the factors of its whole family, so every family with new rows is calibrated anew from all its
    current rows. The stored rows of other families are left as they are. Exports without a group are families of
    their own.
    """
    folder = table_folder(spark, name, source)
    exports = BucketedTable(spark, f"{name}_exports", f"{folder}/exports", TREND_EXPORTS)
    series = BucketedTable(spark, name, f"{folder}/series", CALIBRATED_SERIES)
    # The same for an export's rows and its family's calibrated rows.
    family = F.coalesce(F.concat(F.lit("family "), F.col("family_id")), F.concat(F.lit("export "), F.col("export_id")))
    members = groups.select("export_id", "family_id")

    def merge(rows: DataFrame, number: int) -> None:
        arrived = rows.join(members, "export_id", "left").withColumn("family", family)
        changed = arrived.select("family").distinct()
        touched = touched_buckets(changed, bucket_of("family"))
        current = latest_rows(exports.read(touched, number).union(rows), EXPORT_KEY)
        placed = current.join(members, "export_id", "left").withColumn("family", family)
        exports.write(placed, bucket_of("family"), touched, number)
        renewed = exports.read(touched, number + 1).join(members, "export_id", "left").withColumn("family", family)
        staged = stage_series(renewed.join(changed, "family", "left_semi"), slots, groups, start, end)
        kept = series.read(touched, number).withColumn("family", family).join(changed, "family", "left_anti")
        columns = series.schema.fieldNames()
        series.write(kept.select(columns).union(calibrate(staged, groups).select(columns)), bucket_of(family), touched, number)

    merge_files(spark, source, folder, merge, max_files_per_trigger)
    return series.publish()
