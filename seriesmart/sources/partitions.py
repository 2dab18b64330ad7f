"""Stored tables with one folder per value of a column, of which a refresh rewrites only what changed.

The table keeps a digest of the rows of each value. A refresh compares it with that of the new rows, writes the values
that differ to a new folder and points their partitions there. Folders of earlier versions stay, for queries that
still read them.
"""

from __future__ import annotations

import uuid
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesmart.sources.catalog import create_table, matching_paths, qualified, quote, sql_text, table_location

#: Table properties with this prefix hold the digests.
DIGEST = "rows."


def digests(df: DataFrame, column: str) -> dict[str, str]:
    """Number and hash of the rows of each value of ``column``, whatever their order; repeated rows count."""
    others = [name for name in df.columns if name != column]
    # Hashes skip nulls, so where they stand is hashed too.
    row = F.xxhash64(*others, *(F.col(name).isNull() for name in others)).cast("decimal(38,0)")
    found = df.groupBy(column).agg(F.count("*").alias("rows"), F.sum(row).alias("total"))
    return {value: f"{rows}:{total}" for value, rows, total in found.collect()}


def refresh_partitions(df: DataFrame, name: str, column: str) -> DataFrame:
    """Make the stored table ``name`` equal to ``df``, and return it; values of ``column`` with the same rows keep their files.

    ``column`` holds text with few distinct values, and no null. A refresh that was cut short is completed by the next.
    """
    spark = df.sparkSession
    full, folder = qualified(spark, name), f"{table_location(spark, name)}-{uuid.uuid4().hex}"
    new = digests(df, column)
    if None in new:
        raise ValueError(f"{column} is null in some rows, which belong to no part of {name}")
    columns = [*(one for one in df.columns if one != column), column]
    layout = df.select(columns).schema
    stored = spark.table(full) if spark.catalog.tableExists(full) else None
    if stored is None or [(f.name, f.dataType) for f in stored.schema] != [(f.name, f.dataType) for f in layout]:
        create_table(spark, full, layout, folder, [column])
    properties = {row["key"]: row["value"] for row in spark.sql(f"SHOW TBLPROPERTIES {full}").collect()}
    old = {key.removeprefix(DIGEST): value for key, value in properties.items() if key.startswith(DIGEST)}

    def part(value: str) -> str:
        return f"PARTITION ({quote(column)} = '{sql_text(value)}')"

    def note(values: dict[str, str]) -> None:
        said = ", ".join(f"'{DIGEST}{sql_text(value)}' = '{digest}'" for value, digest in values.items())
        spark.sql(f"ALTER TABLE {full} SET TBLPROPERTIES ({said})")

    changed = [value for value, digest in new.items() if old.get(value) != digest]
    gone = [value for value in old if value not in new]
    if changed:
        df.select(columns).filter(F.col(column).isin(changed)).write.partitionBy(column).parquet(folder)
    if changed or gone:
        # Without a digest while its partition moves, a value is written again if the refresh stops here.
        note(dict.fromkeys([*changed, *gone], ""))
    for path in matching_paths(spark, f"{folder}/{column}=*"):
        value = unquote(path.rpartition("/")[2].partition("=")[2])
        spark.sql(f"ALTER TABLE {full} ADD IF NOT EXISTS {part(value)} LOCATION '{sql_text(path)}'")
        spark.sql(f"ALTER TABLE {full} {part(value)} SET LOCATION '{sql_text(path)}'")
    for value in gone:
        spark.sql(f"ALTER TABLE {full} DROP IF EXISTS {part(value)}")
        spark.sql(f"ALTER TABLE {full} UNSET TBLPROPERTIES IF EXISTS ('{DIGEST}{sql_text(value)}')")
    if changed:
        note({value: new[value] for value in changed})
    spark.catalog.refreshTable(full)
    return spark.table(full).select(df.columns)
