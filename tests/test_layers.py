"""Declared layers: every table is created typed and empty, and the jobs fill them with the
declared columns and types."""

from __future__ import annotations

import pytest

from seriesmart.plans import indicators, marts, search_interest
from seriesmart.sources.catalog import read_stored, replace_table
from seriesmart.sources.layers import LAYERS, declare_layers


def _shape(schema):
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


def test_declare_layers_creates_typed_empty_tables(spark):
    spark.sql("DROP DATABASE IF EXISTS layers_test CASCADE")
    spark.conf.set("spark.seriesmart.database", "layers_test")
    try:
        created = declare_layers(spark)
        assert len(created) == len(LAYERS) == 12
        for name, (schema, _) in LAYERS.items():
            table = spark.table(f"layers_test.{name}")
            assert _shape(table.schema) == _shape(schema) and table.count() == 0
        comment = spark.sql("DESCRIBE TABLE EXTENDED layers_test.calibrated_series").filter("col_name = 'Comment'")
        assert comment.first().data_type == LAYERS["calibrated_series"][1]
    finally:
        spark.conf.unset("spark.seriesmart.database")


@pytest.mark.parametrize("name,job", [
    ("staged_series", search_interest.stage_series),
    ("calibrated_series", search_interest.calibrate_series),
    ("staged_indicators", indicators.stage_indicators),
    ("monthly_mart", marts.monthly_mart),
    ("yearly_mart", marts.yearly_mart),
])
def test_jobs_fill_the_declared_columns(spark, tiny_dir, name, job):
    assert _shape(job(spark, tiny_dir).schema) == _shape(LAYERS[name][0])


def test_descriptions_survive_a_refresh(spark, tiny_dir):
    first = marts.describe_tables(spark, tiny_dir).collect()
    assert marts.describe_tables(spark, tiny_dir).collect() == first
    assert all(row.description.strip() and row.table_description.strip() for row in first)
    found = {name: [(row.column_name, row.column_type) for row in first if row.table_name == name] for name in marts.REFRESHED_TABLES}
    for name, columns in found.items():
        stored = read_stored(spark, name)
        assert columns == [(column, kind.upper()) for column, kind in stored.dtypes]
        assert all(field.metadata["comment"] for field in stored.schema.fields)
    marts.yearly_mart(spark, tiny_dir)
    assert spark.catalog.getTable("seriesmart.yearly_mart").description == LAYERS["yearly_mart"][1]


def test_a_replaced_table_keeps_its_own_descriptions(spark):
    replace_table(spark.range(3), "t_described", comment="a number")
    spark.sql("ALTER TABLE seriesmart.t_described ALTER COLUMN id COMMENT 'the number'")
    for rows in (spark.range(5), spark.range(4).selectExpr("id", "id AS other")):
        out = replace_table(rows, "t_described")
        assert out.count() == rows.count() and out.schema["id"].metadata["comment"] == "the number"
        assert spark.catalog.getTable("seriesmart.t_described").description == "a number"
