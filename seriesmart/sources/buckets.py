"""Stored tables that change bucket by bucket, so that a small change rewrites little.

Rows are dealt out to a fixed number of buckets by a key. A change writes the buckets it touches to a new folder and
then a small list of where every bucket lies now. The newest complete list is the table: whoever reads it sees all of a
change or none of it, untouched buckets keep their files, and a change that was cut short is simply made again. Each
change has a number. One that is repeated starts from the list before it, so it never counts twice. Folders
of earlier changes stay, for queries that still read them.
"""

from __future__ import annotations

import re
import uuid
from typing import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seriesmart.sources.catalog import create_table, matching_paths, qualified

#: Number of buckets. Part of the stored layout: tables written with another number cannot be continued.
BUCKETS = 32
BUCKET = "bucket_number"
_LISTED = re.compile(r"buckets-(\d+)-[^/]+$")


def bucket_of(*key: str | Column) -> Column:
    return F.pmod(F.xxhash64(*key), F.lit(BUCKETS)).cast("int")


class BucketedTable:
    """The table ``name`` with its buckets under ``folder``; its rows have the columns of ``schema``."""

    def __init__(self, spark: SparkSession, name: str, folder: str, schema: T.StructType):
        self.spark, self.name, self.folder, self.schema = spark, name, folder, schema

    def _found(self, pattern: str) -> list[str]:
        """Paths in the table's folder that match a pattern."""
        return matching_paths(self.spark, f"{self.folder}/{pattern}")

    def _places(self, before: int | None = None) -> dict[int, str]:
        """Where each bucket lies after the last change, or after the last one below ``before``."""
        lists = [path.rpartition("/")[0] for path in self._found("buckets-*/_SUCCESS")]
        numbered = [(int(_LISTED.search(path)[1]), path) for path in lists]
        numbered = [one for one in numbered if before is None or one[0] < before]
        if not numbered:
            return {}
        rows = self.spark.read.schema("bucket int, place string").parquet(max(numbered)[1]).collect()  # one for each bucket
        return {row["bucket"]: row["place"] for row in rows}

    def read(self, buckets: Collection[int], before: int) -> DataFrame:
        """The rows of some buckets as they were before change number ``before``."""
        places = self._places(before)
        paths = [places[bucket] for bucket in sorted(buckets) if bucket in places]
        return self.spark.read.schema(self.schema).parquet(*paths) if paths else self.spark.createDataFrame([], self.schema)

    def write(self, rows: DataFrame, bucket: Column, touched: Collection[int], number: int) -> None:
        """Replace the ``touched`` buckets by ``rows``, all of which belong there, as change ``number``."""
        name = f"rows-{number:012d}-{uuid.uuid4().hex}"
        placed = rows.select(*self.schema.fieldNames(), bucket.alias(BUCKET))
        placed.repartition(BUCKET).write.partitionBy(BUCKET).parquet(f"{self.folder}/{name}")
        places = {at: old for at, old in self._places(number).items() if at not in touched}
        places |= {int(path.rpartition("=")[2]): path for path in self._found(f"{name}/{BUCKET}=*")}
        listed = self.spark.createDataFrame(sorted(places.items()), "bucket int, place string").coalesce(1)
        listed.write.parquet(f"{self.folder}/buckets-{number:012d}-{uuid.uuid4().hex}")

    def publish(self) -> DataFrame:
        """Point the table of the catalog to the current buckets, and read it."""
        full, places = qualified(self.spark, self.name), self._places()
        create_table(self.spark, full, T.StructType([*self.schema.fields, T.StructField(BUCKET, T.IntegerType())]), f"{self.folder}/none", [BUCKET])
        if places:
            self.spark.sql(f"ALTER TABLE {full} ADD " + " ".join(f"PARTITION ({BUCKET} = {at}) LOCATION '{place}'" for at, place in places.items()))
        return self.spark.table(full).select(*self.schema.fieldNames())
