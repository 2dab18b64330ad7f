"""Mart jobs: the monthly and yearly marts, their reports and profiles, and the full refresh."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesmart.operators import calibration as cal
from seriesmart.operators import demand, marts, quality
from seriesmart.operators.reshape import stack, within
from seriesmart.plans.indicators import spliced, staged_indicators
from seriesmart.plans.search_interest import PERIOD_END, PERIOD_START, calibrated_series, most_cells, staged_series
from seriesmart.sources.catalog import describe_tables as stored_descriptions
from seriesmart.sources.catalog import read_stored, replace_table
from seriesmart.sources.layers import store_layer
from seriesmart.sources.tables import RAW_TABLES, RawTables

#: Head-count metrics (new and active job openings) and the openings-per-applicant ratio.
HEAD_COUNT_METRICS = ("新規求人", "有効求人")
RATIO_METRIC = "有効求人倍率"


def monthly_rows(raw: RawTables) -> DataFrame:
    return marts.monthly_mart(calibrated_series(raw), staged_indicators(raw), PERIOD_START, PERIOD_END)


def yearly_rows(raw: RawTables) -> DataFrame:
    return marts.yearly_mart(monthly_rows(raw))


def yearly_demand(raw: RawTables) -> DataFrame:
    """The indicator rows of the yearly mart; no search series are read for them."""
    return marts.yearly_mart(marts.conform_indicators(within(staged_indicators(raw), PERIOD_START, PERIOD_END)))


def monthly_mart(spark: SparkSession, base_dir: str) -> DataFrame:
    """Calibrated search interest and staged indicators in one long table; replaces ``monthly_mart``."""
    return store_layer(monthly_rows(RawTables(spark, base_dir)), "monthly_mart")


def yearly_mart(spark: SparkSession, base_dir: str) -> DataFrame:
    """Yearly means of the monthly mart; replaces ``yearly_mart``."""
    return store_layer(yearly_rows(RawTables(spark, base_dir)), "yearly_mart")


def store_yearly_mart(spark: SparkSession, base_dir: str, name: str = "yearly_mart_published") -> DataFrame:
    """Store the yearly mart under ``name``, replacing data and schema, and read it back."""
    return replace_table(yearly_rows(RawTables(spark, base_dir)), name)


def report_demand_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Yearly new and active job openings per office."""
    return marts.trend(
        yearly_demand(RawTables(spark, base_dir)),
        {"metric_name": HEAD_COUNT_METRICS},
        ["year", "scope", "metric_name", "unit", "value"],
    )


def report_demand_ratio(spark: SparkSession, base_dir: str) -> DataFrame:
    """Yearly openings-per-applicant ratio per office (a mean of monthly ratios)."""
    return marts.trend(
        yearly_demand(RawTables(spark, base_dir)),
        {"metric_name": RATIO_METRIC},
        ["year", "scope", "unit", "value"],
    )


def report_role_interest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Yearly calibrated search interest per role keyword and family."""
    return marts.trend(
        yearly_rows(RawTables(spark, base_dir)),
        {"data_source": marts.TRENDS_SOURCE, "category_type": "role_name"},
        ["year", "scope", "category", "value"],
    )


def report_beginner_interest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Yearly search interest per beginner query and family."""
    return marts.trend(
        yearly_rows(RawTables(spark, base_dir)),
        {"data_source": marts.TRENDS_SOURCE, "category_type": "beginner_query"},
        ["year", "scope", "category", "value"],
    )


def report_overview(spark: SparkSession, base_dir: str) -> DataFrame:
    """Years covered, sources and rows of the yearly mart."""
    return marts.overview(yearly_rows(RawTables(spark, base_dir)))


def profile_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows, distinct months and month span of each raw, staging and mart layer table."""
    raw = RawTables(spark, base_dir)
    staged, indicators = staged_series(raw), staged_indicators(raw)
    calibrated = cal.calibrate(staged, raw.trend_groups)
    return quality.profile_tables({
        "raw_exports": within(raw.trend_exports, PERIOD_START, PERIOD_END),
        "raw_indicators": raw.indicator_obs,
        "staged_series": staged,
        "calibrated_series": calibrated,
        "staged_indicators": indicators,
        "monthly_mart": marts.monthly_mart(calibrated, indicators, PERIOD_START, PERIOD_END),
    })


def profile_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per source and category type of the monthly mart: rows, categories, months and span."""
    profile = quality.group_profile(monthly_rows(RawTables(spark, base_dir)), ["data_source", "category_type"],
                                    ["category"])
    return profile.select(
        "data_source", "category_type", "row_count", F.col("distinct_category").alias("distinct_categories"),
        "distinct_months", "first_month", "last_month",
    ).orderBy("data_source", "category_type")


def profile_series_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per keyword type and export group of the calibrated series: rows, distinct keywords,
    distinct months and month span, sorted."""
    profile = quality.group_profile(calibrated_series(RawTables(spark, base_dir)), ["keyword_type", "export_id"],
                                    ["keyword"])
    return profile.select(
        "keyword_type", "export_id", "row_count", F.col("distinct_keyword").alias("distinct_keywords"),
        "distinct_months", "first_month", "last_month",
    ).orderBy("keyword_type", "export_id")


def profile_series_keywords(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per export group and keyword of the calibrated series: rows, distinct months and span."""
    profile = quality.group_profile(calibrated_series(RawTables(spark, base_dir)), ["export_id", "keyword"], [])
    return profile.orderBy("export_id", "keyword")


def profile_indicator_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per office and metric of the staged indicators: rows, distinct months and span."""
    profile = quality.group_profile(staged_indicators(RawTables(spark, base_dir)), ["office_code", "metric_name"], [])
    return profile.orderBy("office_code", "metric_name")


def profile_marts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The monthly and yearly marts profiled side by side."""
    monthly = monthly_rows(RawTables(spark, base_dir))
    return marts.mart_profile(monthly, marts.yearly_mart(monthly))


def profile_yearly_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per source and category type of the yearly mart: rows, categories, metrics and years covered."""
    return yearly_rows(RawTables(spark, base_dir)).groupBy("data_source", "category_type").agg(
        F.count(F.lit(1)).alias("row_count"), F.count_distinct("category").alias("distinct_categories"),
        F.count_distinct("metric_name").alias("distinct_metrics"),
        F.min("year").alias("first_year"), F.max("year").alias("last_year"),
    ).orderBy("data_source", "category_type")


def yearly_values_by_method(spark: SparkSession, base_dir: str) -> DataFrame:
    """Yearly values of the monthly mart, each metric aggregated as the metric master says."""
    raw = RawTables(spark, base_dir)
    return marts.yearly_mart(monthly_rows(raw), methods=raw.metric_master)


def monthly_keys(raw: RawTables) -> DataFrame:
    """The rows of the monthly mart without the search series' values, which need no factors then."""
    cells = cal.labelled_cells(within(raw.trend_exports, PERIOD_START, PERIOD_END), raw.trend_slots, raw.trend_groups)
    series = cells.filter(cal.is_kept(F.col("role"), F.col("is_anchor"))).withColumn("adjusted_trend_value", F.lit(None).cast("double"))
    return marts.monthly_mart(series, staged_indicators(raw), PERIOD_START, PERIOD_END)


def duplicate_mart_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keys that more than one row of the calibrated series, the monthly or the yearly mart holds."""
    raw = RawTables(spark, base_dir)
    return marts.repeated_keys(monthly_keys(raw), most_cells(raw) + raw.indicator_obs.count())


def find_series_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every stretch of months of the reporting period that a search or indicator series has no row for."""
    raw = RawTables(spark, base_dir)
    searches = quality.missing_months(staged_series(raw), ["export_id", "keyword"], PERIOD_START, PERIOD_END)
    indicators = quality.missing_months(demand.stripped(spliced(raw)), demand.SERIES_KEY, PERIOD_START, PERIOD_END)
    run = ["first_month", "last_month", "month_count"]
    return stack(
        searches.select(
            F.lit(marts.TRENDS_SOURCE).alias("data_source"), F.col("export_id").cast("string").alias("scope"),
            F.col("keyword").alias("category"), F.lit(marts.INTEREST_METRIC).alias("metric_name"), *run),
        indicators.select(
            F.lit(marts.INDICATOR_SOURCE).alias("data_source"), F.col("office_code").alias("scope"),
            F.col("occupation_name").alias("category"), "metric_name", *run),
    )


def interest_demand_lag(spark: SparkSession, base_dir: str) -> DataFrame:
    """By how many months each search series leads or follows the demand for IT staff, and how closely."""
    raw = RawTables(spark, base_dir)
    series = staged_series(raw).select("export_id", "keyword", "month", F.col("trend_value").cast("double").alias("value"))
    wanted = within(staged_indicators(raw), PERIOD_START, "2025-12-31")
    return demand.lead_and_lag(series, wanted, ["export_id", "keyword"], most_cells(raw))


def table_row_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row count of every raw table, in one labelled result."""
    raw = RawTables(spark, base_dir)
    return quality.row_counts({name: getattr(raw, name) for name in RAW_TABLES})


#: Stored layers rebuilt by :func:`refresh_marts`, in dependency order.
REFRESHED_TABLES = ("staged_series", "calibrated_series", "staged_indicators", "monthly_mart", "yearly_mart")


def layer_audits(staged: DataFrame, indicators: DataFrame, monthly: DataFrame, searched: int, observed: int) -> DataFrame:
    """Violation counts of the grain and completeness checks: repeated keys of every layer, and incomplete
    years of the staged series. The yearly mart is checked through the monthly rows that it is made of.
    ``searched`` and ``observed`` bound the rows of the first two tables."""
    names = F.explode(F.array(F.lit("monthly_mart"), F.lit("yearly_mart"))).alias("table_name")
    repeated = marts.repeated_keys(monthly, searched + observed).groupBy("table_name").agg(F.count("*").alias("found"))
    checked = staged.sparkSession.range(1).select(names).join(repeated, "table_name", "left")
    return stack(
        quality.series_violations(staged, ("export_id", "keyword"), "staged_series", rows=searched),
        quality.series_violations(indicators, demand.SERIES_KEY, "staged_indicators", rows=observed),
        checked.select(F.lit("duplicate_keys").alias("check_name"), "table_name", F.coalesce("found", F.lit(0)).cast("long").alias("violations")),
    )


def audit_layers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Violation counts of the grain and completeness checks on every layer built from the raw tables."""
    raw = RawTables(spark, base_dir)
    return layer_audits(staged_series(raw), staged_indicators(raw), monthly_keys(raw), most_cells(raw), raw.indicator_obs.count())


def refresh(spark: SparkSession, base_dir: str, partition_marts: bool = False) -> dict[str, DataFrame]:
    """Rebuild the staging and mart tables from the raw tables, each stage reading the stored
    table of the one before, so every stage is a cut in the lineage. Repeating a run, or
    restarting one that stopped, replaces each table in full and gives the same tables.

    With ``partition_marts`` the two marts are stored in one folder per year, so that reports
    filtering on years read only those folders; worthwhile when the marts are large.
    """
    raw = RawTables(spark, base_dir)
    by_year = ("year",) if partition_marts else ()
    layers = {}
    layers["staged_series"] = store_layer(staged_series(raw), "staged_series")
    layers["calibrated_series"] = store_layer(
        cal.calibrate(layers["staged_series"], raw.trend_groups), "calibrated_series")
    layers["staged_indicators"] = store_layer(staged_indicators(raw), "staged_indicators")
    layers["monthly_mart"] = store_layer(
        marts.monthly_mart(layers["calibrated_series"], layers["staged_indicators"], PERIOD_START, PERIOD_END),
        "monthly_mart", partition_by=by_year)
    layers["yearly_mart"] = store_layer(marts.yearly_mart(layers["monthly_mart"]), "yearly_mart",
                                          partition_by=by_year)
    layers["refresh_audits"] = replace_table(
        layer_audits(layers["staged_series"], layers["staged_indicators"], layers["monthly_mart"],
                     layers["staged_series"].count(), layers["staged_indicators"].count()), "refresh_audits")
    return layers


def refresh_marts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rebuild the five stored layers in dependency order, audit them, and report their sizes."""
    refresh(spark, base_dir)
    return stack(*[
        read_stored(spark, name).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count")
        for name in REFRESHED_TABLES
    ])


def describe_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """The data dictionary of the five stored layers, as the catalog has it after a refresh."""
    refresh(spark, base_dir)
    return stored_descriptions(spark, REFRESHED_TABLES)
