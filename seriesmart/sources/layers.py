"""Schemas and descriptions of the stored layers: raw, master, staging and mart tables.

``declare_layers`` creates the namespace and every table, empty and typed, with a table
description and column descriptions, so that reporting tools can browse the layers before the
first refresh. The jobs that fill the tables replace their data in full and keep the descriptions.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from seriesmart.sources import tables
from seriesmart.sources.catalog import declare_tables, replace_table


def _schema(*fields: tuple[str, T.DataType, str]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True, {"comment": c}) for n, t, c in fields])


_S, _L, _D, _DT, _B = T.StringType(), T.LongType(), T.DoubleType(), T.DateType(), T.BooleanType()

#: Keyword attributes: category, type, display order and anchor flag.
KEYWORD_MASTER = _schema(
    ("keyword", _S, "search keyword as labelled in the lookup"), ("role_category", _S, "role grouping"),
    ("keyword_type", _S, "role_name or beginner_query"), ("display_order", _L, "order in reports"),
    ("is_anchor", _B, "whether the keyword is an anchor series"),
)
STAGED_SERIES = _schema(
    ("month", _DT, "first day of the month"), ("export_id", _L, "export group"),
    ("family_id", _L, "calibration family"), ("keyword", _S, "series label from the lookup"),
    ("keyword_type", _S, "role_name or beginner_query"), ("trend_value", _L, "index within the export group"),
    ("is_anchor", _B, "the group's anchor series"),
)
CALIBRATED_SERIES = _schema(
    ("month", _DT, "first day of the month"), ("export_id", _L, "export group"),
    ("family_id", _L, "calibration family"), ("keyword", _S, "series label"),
    ("keyword_type", _S, "role_name or beginner_query"), ("original_trend_value", _D, "index as exported"),
    ("adjusted_trend_value", _D, "index on the family's base scale"),
    ("adjustment_factor", _D, "base anchor mean over own anchor mean; 1.0 for base and stand-alone groups"),
    ("is_anchor", _B, "the group's anchor series"),
)
STAGED_INDICATORS = _schema(
    ("month", _DT, "first day of the month"), ("office_code", _S, "employment office"),
    ("occupation_name", _S, "occupation as published"), ("metric_name", _S, "demand metric"),
    ("value", _D, "head count or openings per applicant; null if suppressed"), ("unit", _S, "unit of the metric"),
    ("source_file", _S, "release that the value was taken from"),
)
MONTHLY_MART = _schema(
    ("month", _DT, "first day of the month"), ("year", _L, "calendar year"),
    ("data_source", _S, "google_trends or estat"), ("scope", _S, "calibration family or employment office"),
    ("category_type", _S, "keyword type or occupation"), ("category", _S, "keyword or occupation name"),
    ("metric_name", _S, "measure"), ("value", _D, "monthly value"), ("unit", _S, "unit of the measure"),
)
YEARLY_MART = _schema(
    ("year", _L, "calendar year"), ("data_source", _S, "google_trends or estat"),
    ("scope", _S, "calibration family or employment office"), ("category_type", _S, "keyword type or occupation"),
    ("category", _S, "keyword or occupation name"), ("metric_name", _S, "measure"),
    ("value", _D, "yearly aggregate of the monthly values"), ("aggregation_method", _S, "AVG or SUM"),
    ("unit", _S, "unit of the measure"),
)

#: Every stored table with its schema and description, by layer.
LAYERS: dict[str, tuple[T.StructType, str]] = {
    "raw_trend_exports": (tables.TREND_EXPORTS, "raw wide search-interest export rows, bound by position"),
    "raw_trend_groups": (tables.TREND_GROUPS, "raw export groups with family, role and anchor"),
    "raw_trend_slots": (tables.TREND_SLOTS, "raw label lookup of export columns"),
    "raw_indicator_obs": (tables.INDICATOR_OBS, "raw long labour-market observations"),
    "raw_release_periods": (tables.RELEASE_PERIODS, "raw release manifest with trusted periods"),
    "mst_keyword": (KEYWORD_MASTER, "keyword attributes"),
    "mst_metric": (tables.METRIC_MASTER, "metric attributes and aggregation methods"),
    "staged_series": (STAGED_SERIES, "one loaded value of a labelled search series in a month of the period"),
    "calibrated_series": (CALIBRATED_SERIES, "one value of a search series in a month, on its family's base scale"),
    "staged_indicators": (STAGED_INDICATORS, "one demand value of IT staff for an office and month, from its trusted release"),
    "monthly_mart": (MONTHLY_MART, "one monthly value of search interest or job demand"),
    "yearly_mart": (YEARLY_MART, "one yearly aggregate of search interest or job demand"),
}


def declare_layers(spark: SparkSession) -> list[str]:
    """Create the database and every layer table that does not exist yet, empty and typed."""
    return declare_tables(spark, LAYERS)


def store_layer(df: DataFrame, name: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Replace the layer table ``name`` by ``df``, with the descriptions of the layer."""
    layout, comment = LAYERS[name]
    return replace_table(df, name, partition_by, layout, comment)
