"""Stored tables and views in the session catalog.

Stored tables are external Parquet tables under the shared output root, one folder per table.
Replacing a table writes a new folder and then points the table there, so data and schema are both
replaced and a repeated or restarted run converges to the same table. Views are stored as SQL
text, so they are evaluated each time they are read.
"""

from __future__ import annotations

import uuid
from typing import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from seriesmart.session import database, output_root


def quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def sql_text(text: str) -> str:
    return text.replace("\\", "\\\\").replace("'", "\\'")


def matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Paths that match a pattern, in whatever file system it names."""
    path = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    found = path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path)
    return [status.getPath().toString() for status in found or []]


def qualified(spark: SparkSession, name: str) -> str:
    """``database.name`` for an unqualified table name, creating the database if needed."""
    if "." in name:
        return name
    db = database(spark)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote(db)}")
    return f"{quote(db)}.{quote(name)}"


def table_location(spark: SparkSession, name: str) -> str:
    """Folder of a stored table: one folder per database and table under the output root."""
    parts = [p.strip("`") for p in name.split(".")]
    db, table = (parts[0], parts[1]) if len(parts) == 2 else (database(spark), parts[-1])
    return f"{output_root(spark)}/tables/{db}.db/{table}"


def _columns_sql(schema: T.StructType) -> str:
    """Column definitions, with the descriptions in the fields' ``comment`` metadata."""
    return ", ".join(
        f"{quote(f.name)} {f.dataType.simpleString()}"
        + (f" COMMENT '{sql_text(f.metadata['comment'])}'" if f.metadata.get("comment") else "") for f in schema.fields
    )


def create_table(spark: SparkSession, full: str, schema: T.StructType, location: str, partition_by: Sequence[str] = (),
                 comment: str | None = None) -> None:
    """Drop the table ``full`` and create it over the Parquet files at ``location``; files are neither moved nor removed."""
    parts = f"PARTITIONED BY ({', '.join(map(quote, partition_by))})" if partition_by else ""
    said = f"COMMENT '{sql_text(comment)}'" if comment else ""
    spark.sql(f"DROP TABLE IF EXISTS {full}")
    spark.sql(f"CREATE TABLE {full} ({_columns_sql(schema)}) USING parquet {parts} LOCATION '{sql_text(location)}' {said}")


def _described(spark: SparkSession, full: str, schema: T.StructType, layout: T.StructType | None) -> T.StructType:
    """``schema`` with the column descriptions of ``layout``, or else those that the stored table has."""
    source = layout or (spark.table(full).schema if spark.catalog.tableExists(full) else T.StructType())
    said = {field.name: field.metadata["comment"] for field in source.fields if field.metadata.get("comment")}
    return T.StructType([
        T.StructField(f.name, f.dataType, True, {"comment": said[f.name]} if f.name in said else {}) for f in schema.fields
    ])


def replace_table(df: DataFrame, name: str, partition_by: Sequence[str] = (), layout: T.StructType | None = None,
                  comment: str | None = None) -> DataFrame:
    """Store ``df`` as table ``name``, replacing earlier data and schema; return the stored table.

    The rows go to a new folder, and the table is pointed there once they are complete. A write that
    fails leaves the earlier table as it was, and ``df`` may read the table it replaces. Folders of
    earlier versions stay, for queries that still read them.

    ``comment`` describes a row of the table, and the ``comment`` metadata of ``layout`` its columns. Without
    them, the descriptions that the table has stay. A table that keeps its columns and is not partitioned is never
    dropped, so readers find it at any time.
    """
    spark = df.sparkSession
    full = qualified(spark, name)
    location = f"{table_location(spark, name)}-{uuid.uuid4().hex}"
    df.write.partitionBy(*partition_by).parquet(location)
    schema = _described(spark, full, df.schema, layout)
    old = spark.catalog.getTable(full) if spark.catalog.tableExists(full) else None
    comment = comment or (old.description if old else None)
    columns = spark.catalog.listColumns(full) if old and old.tableType != "VIEW" else []
    same = [(c.name, c.dataType, c.description, c.isPartition) for c in columns] == [
        (f.name, f.dataType.simpleString(), f.metadata.get("comment"), False) for f in schema.fields
    ]
    if same and not partition_by and comment == old.description:
        spark.sql(f"ALTER TABLE {full} SET LOCATION '{sql_text(location)}'")
        spark.catalog.refreshTable(full)
    else:
        create_table(spark, full, schema, location, partition_by, comment)
    if partition_by:
        spark.catalog.recoverPartitions(full)
    return spark.table(full)


def describe_tables(spark: SparkSession, names: Sequence[str]) -> DataFrame:
    """The columns of stored tables with their types and descriptions, as the catalog has them."""
    rows = []
    for name in names:
        full = qualified(spark, name)
        said = spark.catalog.getTable(full).description
        rows += [(name, at, c.name, c.dataType.upper(), c.description, said) for at, c in enumerate(spark.catalog.listColumns(full), 1)]
    return spark.createDataFrame(rows, "table_name string, position int, column_name string, column_type string, description string, table_description string")


def read_stored(spark: SparkSession, name: str) -> DataFrame:
    """Read a stored table, refreshing its file listing first so new files are seen."""
    full = qualified(spark, name)
    spark.catalog.refreshTable(full)
    return spark.table(full)


def publish_view(spark: SparkSession, name: str, query: str) -> DataFrame:
    """Create or replace the view ``name`` over SQL text; the view is evaluated when read."""
    full = qualified(spark, name)
    spark.sql(f"CREATE OR REPLACE VIEW {full} AS {query}")
    return spark.table(full)


def parquet_source(path: str) -> str:
    """SQL reference to Parquet files at ``path``; listed again on every read of a view."""
    return "parquet.`" + path.replace("`", "``") + "`"


def register_parquet_table(spark: SparkSession, name: str, location: str, schema: T.StructType) -> None:
    """Drop and register an external table over Parquet files at ``location``; the files stay."""
    create_table(spark, qualified(spark, name), schema, location)


def register_csv_table(spark: SparkSession, name: str, location: str, schema: T.StructType,
                       options: dict | None = None) -> DataFrame:
    """Drop and register a schema-on-read CSV table over a folder; dropping keeps the files.

    Comma separated, double quoted, one header line; the declared schema binds columns by
    position, so header names do not matter. The table is read with a fresh file listing.
    """
    full = qualified(spark, name)
    opts = {"header": "true", "sep": ",", "quote": '"', "escape": '"', **(options or {})}
    option_sql = ", ".join(f"'{k}' '{v}'" for k, v in {**opts, "path": location}.items())
    spark.sql(f"DROP TABLE IF EXISTS {full}")
    spark.sql(f"CREATE TABLE {full} ({_columns_sql(schema)}) USING csv OPTIONS ({option_sql})")
    return read_stored(spark, name)


def declare_tables(spark: SparkSession, specs: dict[str, tuple[T.StructType, str]]) -> list[str]:
    """Create the database and empty typed tables with table comments, unless they exist.

    ``specs`` maps a table name to its schema and description; column descriptions travel in
    each field's ``comment`` metadata.
    """
    created = []
    for name, (schema, comment) in specs.items():
        full = qualified(spark, name)
        location = table_location(spark, name)
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {full} ({_columns_sql(schema)}) USING parquet "
            f"LOCATION '{location}' COMMENT '{sql_text(comment)}'"
        )
        created.append(full)
    return created
