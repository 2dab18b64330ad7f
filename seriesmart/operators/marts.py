"""Monthly and yearly marts: unlike measures stacked in one long table, never joined side by side."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesmart.functions.columns import year_of
from seriesmart.operators.reshape import deal_out, stack, within

#: Mart labels: search-interest source, job-statistics source, the search-interest metric
#: (検索関心指数, "search-interest index") and its unit, and the indicators' category type.
TRENDS_SOURCE = "google_trends"
INDICATOR_SOURCE = "estat"
INTEREST_METRIC = "検索関心指数"
INTEREST_UNIT = "index"
OCCUPATION_TYPE = "occupation"

MONTHLY_COLUMNS = ("month", "year", "data_source", "scope", "category_type", "category", "metric_name", "value", "unit")
YEARLY_KEY = ("year", "data_source", "scope", "category_type", "category", "metric_name", "unit")
YEARLY_COLUMNS = ("year", "data_source", "scope", "category_type", "category", "metric_name", "value",
                  "aggregation_method", "unit")

_AGGREGATES = {"AVG": F.avg, "SUM": F.sum}


def conform_series(calibrated: DataFrame) -> DataFrame:
    """Calibrated search interest in the mart schema; the scope is the calibration family."""
    return calibrated.select(
        "month", year_of("month").alias("year"), F.lit(TRENDS_SOURCE).alias("data_source"),
        F.col("family_id").cast("string").alias("scope"), F.col("keyword_type").alias("category_type"),
        F.col("keyword").alias("category"), F.lit(INTEREST_METRIC).alias("metric_name"),
        F.col("adjusted_trend_value").alias("value"), F.lit(INTEREST_UNIT).alias("unit"),
    )


def conform_indicators(staged: DataFrame) -> DataFrame:
    """Staged indicators in the mart schema; the scope is the employment office."""
    return staged.select(
        "month", year_of("month").alias("year"), F.lit(INDICATOR_SOURCE).alias("data_source"),
        F.col("office_code").alias("scope"), F.lit(OCCUPATION_TYPE).alias("category_type"),
        F.col("occupation_name").alias("category"), "metric_name", "value", "unit",
    )


def monthly_mart(calibrated: DataFrame, staged_indicators: DataFrame, start, end) -> DataFrame:
    """Both sources within the period, stacked; repeats and null values stay."""
    return stack(
        conform_series(within(calibrated, start, end)),
        conform_indicators(within(staged_indicators, start, end)),
    ).select(*MONTHLY_COLUMNS)


def yearly_mart(monthly: DataFrame, method: str = "AVG", methods: DataFrame | None = None) -> DataFrame:
    """Yearly aggregate of the monthly mart per source, scope, category, metric and unit.

    ``AVG`` is the unweighted mean of the non-null monthly values (partial years as they are);
    ``SUM`` their sum. A null grouping value forms its own group. With ``methods``, a table of
    ``metric_name`` and ``aggregation_method`` such as the metric master, each listed metric uses
    its own method and the others use ``method``.
    """
    default = method.upper()
    if default not in _AGGREGATES:
        raise ValueError(f"aggregation method must be one of {sorted(_AGGREGATES)}")
    if methods is None:
        agg = _AGGREGATES[default]
        return monthly.groupBy(*YEARLY_KEY).agg(agg("value").alias("value")).select(
            *YEARLY_KEY[:-1], "value", F.lit(default).alias("aggregation_method"), "unit"
        )
    table = methods.select("metric_name", F.upper("aggregation_method").alias("_method"))
    tagged = monthly.join(table, "metric_name", "left").withColumn(
        "aggregation_method", F.coalesce(F.col("_method"), F.lit(default)))
    grouped = tagged.groupBy(*YEARLY_KEY, "aggregation_method").agg(
        F.avg("value").alias("_avg"), F.sum("value").alias("_sum"))
    value = F.when(F.col("aggregation_method") == "SUM", F.col("_sum")).otherwise(F.col("_avg"))
    return grouped.select(*YEARLY_KEY[:-1], value.alias("value"), "aggregation_method", "unit")


def repeated_keys(monthly: DataFrame, rows: int | None = None) -> DataFrame:
    """Keys that more than one row of the calibrated series, the monthly or the yearly mart holds, from one pass.

    ``monthly`` holds the rows of the monthly mart; their values are not used. The calibrated series are its
    search-interest rows, and the yearly mart has one row per year and unit, so a yearly key repeats if its unit
    changes. Columns outside a table's key are null. ``rows`` bounds the number of rows; without it they are counted.
    """
    key = ["data_source", "scope", "category_type", "category", "metric_name"]
    dealt = deal_out(monthly.select("year", "month", *key, "unit"), key, rows)
    months = dealt.groupBy("year", "month", *key).agg(F.count("*").alias("rows"), F.collect_set(F.struct("unit")).alias("units"))
    # A year has few months, and a metric few units.
    years = months.groupBy("year", *key).agg(
        F.collect_list(F.when(F.col("rows") > 1, F.struct("month", "rows"))).alias("repeated"),
        F.size(F.array_distinct(F.flatten(F.collect_list("units")))).alias("units"),
    ).filter((F.size("repeated") > 0) | (F.col("units") > 1))

    def found(name: str, month, year, rows, whole: bool = True):
        text = F.lit(None).cast("string")
        return F.struct(
            F.lit(name).alias("table_name"), month.cast("date").alias("month"), year.cast("long").alias("year"),
            (F.col("data_source") if whole else text).alias("data_source"), "scope", "category_type", "category",
            (F.col("metric_name") if whole else text).alias("metric_name"), rows.cast("long").alias("row_count"),
        )

    none = F.lit(None)
    series = F.transform("repeated", lambda one: found("calibrated_series", one.month, none, one.rows, whole=False))
    return years.select(F.inline(F.concat(
        F.transform("repeated", lambda one: found("monthly_mart", one.month, none, one.rows)),
        F.filter(series, lambda one: F.col("data_source") == TRENDS_SOURCE),
        F.filter(F.array(found("yearly_mart", none, F.col("year"), F.col("units"))), lambda one: one.row_count > 1),
    )))


def trend(yearly: DataFrame, where: dict, columns: Sequence[str]) -> DataFrame:
    """Report rows of the yearly mart: exact-match filters on mart columns, chosen columns."""
    condition = F.lit(True)
    for column, values in where.items():
        values = [values] if isinstance(values, str) else list(values)
        condition = condition & F.col(column).isin(values)
    return yearly.filter(condition).select(*columns)


def overview(yearly: DataFrame) -> DataFrame:
    """Years covered, number of distinct sources and number of rows of the yearly mart."""
    return yearly.agg(
        F.min("year").alias("first_year"), F.max("year").alias("last_year"),
        F.count_distinct("data_source").alias("source_count"), F.count(F.lit(1)).alias("row_count"),
    )


def mart_profile(monthly: DataFrame, yearly: DataFrame) -> DataFrame:
    """The two marts side by side; month measures are null for the yearly mart.

    Rows are counted per combination of the profiled columns first, so that the distinct counts run
    over those combinations instead of the marts' rows.
    """
    profiled = ["data_source", "category_type", "category", "metric_name", "year"]

    def measures(df: DataFrame, name: str, months: bool) -> DataFrame:
        aggs = [
            F.coalesce(F.sum("rows"), F.lit(0)).cast("long").alias("row_count"),
            F.count_distinct("data_source").alias("distinct_sources"),
            F.count_distinct("category_type").alias("distinct_category_types"),
            F.count_distinct("category").alias("distinct_categories"),
            F.count_distinct("metric_name").alias("distinct_metrics"),
            F.count_distinct("year").alias("distinct_years"),
        ]
        if months:
            aggs += [F.count_distinct("month").alias("distinct_months"), F.min("month").alias("first_month"),
                     F.max("month").alias("last_month")]
        counted = df.groupBy(*profiled, *(["month"] if months else [])).agg(F.count(F.lit(1)).alias("rows"))
        return counted.agg(*aggs).select(F.lit(name).alias("table_name"), "*")

    return stack(measures(monthly, "monthly_mart", True), measures(yearly, "yearly_mart", False), pad=True)
