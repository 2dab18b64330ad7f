"""Reading the tables and streaming rows through Python in small Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Rows handled at a time, so that long texts and their results stay small in memory.
BATCH_ROWS = 200


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def map_rows(df: DataFrame, func: Callable[[list[list]], list[list]], schema: str) -> DataFrame:
    """Apply ``func`` to the columns of a few rows at a time, as lists; it returns the output columns.

    ``schema`` is a DDL string. The number of rows may change.
    """
    template = df.sparkSession.createDataFrame([], schema).toArrow().schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, BATCH_ROWS):
                part = batch.slice(start, BATCH_ROWS)
                out = func([column.to_pylist() for column in part.columns])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(values, kind) for values, kind in zip(out, template.types)], schema=template
                )

    return df.mapInArrow(run, schema)


def text_of(column: str):
    """The text column with nulls read as empty texts."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def free_name(docs: DataFrame, name: str) -> str:
    """``name``, or a longer one that ``docs`` has no column of."""
    taken = {column.lower() for column in docs.columns}
    while name.lower() in taken:
        name += "_"
    return name
