"""Land arriving observation files into a raw table, exactly once.

A file-source stream with a declared schema feeds a Parquet file sink. The checkpoint records
which files were taken and the sink's metadata log records which outputs were committed, so a
run that stops at any point and is started again neither skips nor repeats a file. Each source has
a sink of its own, and the table is a view of all sinks landed under its name. Rows are appended
unchanged: no window, watermark, filter or de-duplication applies.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from seriesmart.session import output_root
from seriesmart.sources.catalog import parquet_source, publish_view

#: Files are taken however old they are: Spark otherwise skips those a week older than the newest.
ANY_AGE = "365000d"


def stream_location(spark: SparkSession, name: str, source: str) -> tuple[str, str]:
    """Sink folder and checkpoint folder of the landing stream of ``source`` into ``name``.

    Both are stable for one source, so that a restarted run resumes where it stopped.
    """
    key = hashlib.sha1(source.encode("utf-8")).hexdigest()[:16]
    base = f"{output_root(spark)}/streams/{name}/{key}"
    return f"{base}/data", f"{base}/checkpoint"


def landed_sinks(spark: SparkSession, name: str) -> list[str]:
    """The sink folders of all sources that have landed files under ``name``."""
    pattern = spark._jvm.org.apache.hadoop.fs.Path(f"{output_root(spark)}/streams/{name}/*/data/_spark_metadata")
    found = pattern.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(pattern)
    return sorted(status.getPath().getParent().toString() for status in found or [])


def land_files(spark: SparkSession, source: str, schema: T.StructType, name: str, fmt: str = "parquet",
               options: dict | None = None, max_files_per_trigger: int = 1000) -> DataFrame:
    """Append every file that has arrived under ``source`` (a folder or glob) to table ``name``.

    Runs the stream until all available files are landed (``availableNow``), in micro-batches
    of at most ``max_files_per_trigger`` files, then returns the table.
    """
    sink, checkpoint = stream_location(spark, name, source)
    reader = spark.readStream.format(fmt).schema(schema).options(
        maxFilesPerTrigger=max_files_per_trigger, maxFileAge=ANY_AGE
    )
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    query = (
        reader.load(source).writeStream.format("parquet")
        .option("path", sink).option("checkpointLocation", checkpoint)
        .outputMode("append").trigger(availableNow=True).start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    columns = ", ".join(f"`{field.name}`" for field in schema.fields)
    sinks = landed_sinks(spark, name)
    if not sinks:
        return spark.createDataFrame([], schema)
    return publish_view(spark, name, " UNION ALL ".join(f"SELECT {columns} FROM {parquet_source(path)}" for path in sinks))
