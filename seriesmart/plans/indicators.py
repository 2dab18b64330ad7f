"""Labour-market indicator jobs: splicing releases, staging, views and release audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seriesmart.functions.columns import year_of
from seriesmart.operators import demand, quality, releases
from seriesmart.operators.reshape import as_date, keep_members, pivot_metrics, within
from seriesmart.plans.search_interest import PERIOD_END, PERIOD_START
from seriesmart.sources.catalog import parquet_source, publish_view, replace_table
from seriesmart.sources.layers import store_layer
from seriesmart.sources.partitions import refresh_partitions
from seriesmart.sources.tables import RawTables

#: The one occupation the staged indicators keep: IT and communications engineers.
IT_OCCUPATION = "情報処理・通信技術者"
#: Demand metrics and their wide column names: new openings, active openings, openings per applicant.
DEMAND_COLUMNS = {
    "新規求人": "new_job_openings",
    "有効求人": "active_job_openings",
    "有効求人倍率": "active_job_opening_to_applicant_ratio",
}
DEMAND_METRICS = tuple(DEMAND_COLUMNS)
#: Head counts that add up over offices: new and active openings, new and active applicants.
HEAD_COUNTS = {
    "新規求人": "new_job_openings", "有効求人": "active_job_openings",
    "新規求職": "new_job_applicants", "有効求職": "active_job_applicants",
}
#: Consecutive releases and the months in which both hold data: (old, new, first, last).
OVERLAPS = (
    ("2004_2012", "2012_2022", "2012-03-01", "2012-12-01"),
    ("2012_2022", "2023_2025", "2022-01-01", "2022-12-01"),
)
#: Rows per office and metric expected in the staged indicators: 2013-01 to 2025-12.
EXPECTED_MONTHS = 156

WIDE_KEY = ("month", "office_code", "occupation_name")
UNIFIED_VIEW = "unified_indicators"
WIDE_VIEW = "wide_indicators"


def spliced(raw: RawTables) -> DataFrame:
    return releases.splice(raw.indicator_obs, raw.release_periods)


def staged_indicators(raw: RawTables) -> DataFrame:
    """Spliced releases limited to the IT occupation's three demand metrics (exact names)."""
    return keep_members(spliced(raw), {"occupation_name": [IT_OCCUPATION], "metric_name": DEMAND_METRICS})


def splice_releases(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every release cut to its trusted period, all members; stored as ``spliced_indicators``."""
    return replace_table(spliced(RawTables(spark, base_dir)), "spliced_indicators")


def splice_reporting_period(spark: SparkSession, base_dir: str) -> DataFrame:
    """The spliced releases of the reporting period, from observations stored by release.

    Only releases whose rows changed are stored anew, in ``observations_by_release``, and only those
    trusted for a part of the period are read.
    """
    raw = RawTables(spark, base_dir)
    stored = refresh_partitions(raw.indicator_obs, "observations_by_release", "source_file")
    recent = raw.release_periods.filter((F.col("end_month") >= as_date(PERIOD_START)) & (F.col("start_month") <= as_date(PERIOD_END)))
    return within(releases.splice(stored, recent), PERIOD_START, PERIOD_END)


def untrusted_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows the splice drops, with the reason; stored as ``untrusted_indicators``."""
    raw = RawTables(spark, base_dir)
    return replace_table(releases.untrusted(raw.indicator_obs, raw.release_periods), "untrusted_indicators")


def release_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per release: months held, rows, trusted period and rows outside it."""
    raw = RawTables(spark, base_dir)
    return releases.release_coverage(raw.indicator_obs, raw.release_periods)


def stage_indicators(spark: SparkSession, base_dir: str) -> DataFrame:
    """IT occupation demand metrics from the spliced releases; replaces ``staged_indicators``."""
    return store_layer(staged_indicators(RawTables(spark, base_dir)), "staged_indicators")


def indicator_completeness(spark: SparkSession, base_dir: str) -> DataFrame:
    """Spliced series years with other than twelve distinct months, per office, occupation, metric."""
    raw = RawTables(spark, base_dir)
    return quality.incomplete_years(
        spliced(raw), by=("office_code", "occupation_name", "metric_name"), rows=raw.indicator_obs.count()
    ).select("office_code", "occupation_name", "metric_name", "year", "month_count")


def group_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Indicator rows per release and metric."""
    obs = RawTables(spark, base_dir).indicator_obs
    return obs.groupBy("source_file", "metric_name").agg(F.count(F.lit(1)).alias("row_count"))


def distinct_members(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct (metric, unit) pairs, compared exactly."""
    return RawTables(spark, base_dir).indicator_obs.select("metric_name", "unit").distinct()


def distinct_occupations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct occupation names, padded variants included, with their row counts."""
    obs = RawTables(spark, base_dir).indicator_obs
    return obs.groupBy("occupation_name").agg(F.count(F.lit(1)).alias("row_count"))


def duplicate_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staged indicator keys (month, office, occupation, metric) occurring more than once."""
    return quality.duplicate_keys(staged_indicators(RawTables(spark, base_dir)), releases.OBSERVATION_KEY)


def null_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total rows and nulls per column of the indicator observations, in one pass."""
    return quality.null_counts(RawTables(spark, base_dir).indicator_obs, releases.OBSERVATION_COLUMNS)


def check_expected_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staged (office, occupation, metric) combinations whose row count is not the expected
    156 months; every office present gets all three metrics, counting 0 for a missing one.

    Counted are the rows of 2013-01 to 2025-12, the months the expectation is about; an office is
    expected there even if all its rows are earlier.
    """
    staged = staged_indicators(RawTables(spark, base_dir))
    keys = ["office_code", "occupation_name", "metric_name"]
    actual = within(staged, "2013-01-01", "2025-12-01").groupBy(*keys).agg(F.count(F.lit(1)).alias("actual_rows"))
    expected = staged.select("office_code").distinct().select(
        "office_code",
        F.lit(IT_OCCUPATION).alias("occupation_name"),
        F.explode(F.array(*[F.lit(m) for m in DEMAND_METRICS])).alias("metric_name"),
        F.lit(EXPECTED_MONTHS).cast("long").alias("expected_rows"),
    )
    return quality.check_counts(actual, expected, keys)


def release_overlaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Consecutive releases of the manifest and the months in which both hold data."""
    raw = RawTables(spark, base_dir)
    return releases.release_overlaps(raw.indicator_obs, raw.release_periods)


def reconcile_overlap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keys where consecutive releases disagree within their overlap months."""
    return releases.reconcile(RawTables(spark, base_dir).indicator_obs, OVERLAPS)


def revision_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """How successive releases revised each indicator value that two releases or more hold."""
    raw = RawTables(spark, base_dir)
    return releases.revision_history(raw.indicator_obs, raw.release_periods)


def national_demand(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly head counts of all offices together per occupation, and openings per applicant from the totals."""
    totals = demand.national_totals(
        spliced(RawTables(spark, base_dir)), HEAD_COUNTS, "active_job_opening_to_applicant_ratio",
        ("active_job_openings", "active_job_applicants"),
    )
    return totals.select("month", "occupation_name", *HEAD_COUNTS.values(), "active_job_opening_to_applicant_ratio", "office_count")


def adjust_seasonality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every spliced indicator series with its trend, seasonal factors and adjusted values."""
    raw = RawTables(spark, base_dir)
    return demand.adjust_seasonality(spliced(raw), raw.indicator_obs.count())


def with_year(df: DataFrame) -> DataFrame:
    """Add the calendar year after ``month``; a text month (as in an external CSV table) is
    parsed with an explicit ``yyyy-MM-dd`` format first."""
    month = F.col("month")
    if isinstance(df.schema["month"].dataType, T.StringType):
        month = F.to_date(month, "yyyy-MM-dd")
    return df.select(month.alias("month"), year_of(month).alias("year"), *[c for c in df.columns if c != "month"])


def wide_rows(obs: DataFrame) -> DataFrame:
    """One row per (month, office, occupation) with one column per demand metric (largest value)."""
    wide = pivot_metrics(obs, WIDE_KEY, DEMAND_COLUMNS)
    return with_year(wide)


def unified_sql(source: str) -> str:
    """Spark SQL of the unified view: every observation with its calendar year, nothing filtered."""
    return (
        "SELECT month, CAST(year(month) AS BIGINT) AS year, office_code, occupation_name, metric_name, "
        f"value, unit, source_file FROM {source}"
    )


def wide_sql(source: str) -> str:
    """Spark SQL of the wide view: the pivot of :func:`wide_rows`, as view text."""
    columns = ", ".join(
        f"MAX(CASE WHEN metric_name = '{metric}' THEN value END) AS {column}" for metric, column in DEMAND_COLUMNS.items()
    )
    return (
        "SELECT month, CAST(year(month) AS BIGINT) AS year, office_code, occupation_name, "
        f"{columns} FROM {source} GROUP BY month, office_code, occupation_name"
    )


def unified_view(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish every observation, with a year column, as the view ``unified_indicators``."""
    source = parquet_source(RawTables(spark, base_dir).path("indicator_obs"))
    return publish_view(spark, UNIFIED_VIEW, unified_sql(source))


def wide_indicator_view(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish the wide pivot of the observations as the view ``wide_indicators``."""
    source = parquet_source(RawTables(spark, base_dir).path("indicator_obs"))
    return publish_view(spark, WIDE_VIEW, wide_sql(source))


def publish_wide_view(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish (create or replace) the wide indicator query as a named view and read it."""
    return wide_indicator_view(spark, base_dir)


def unified_rows_by_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows of the unified view per calendar year, as the view's audit counts them."""
    unified = with_year(RawTables(spark, base_dir).indicator_obs)
    return unified.groupBy("year").agg(F.count(F.lit(1)).alias("row_count"))


def wide_rows_by_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows of the wide view (one per month, office and occupation) per calendar year."""
    wide = wide_rows(RawTables(spark, base_dir).indicator_obs)
    return wide.groupBy("year").agg(F.count(F.lit(1)).alias("row_count"))


def wide_view_null_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows of the wide view and the nulls in each of its columns."""
    counts = quality.null_counts(wide_rows(RawTables(spark, base_dir).indicator_obs))
    return counts.withColumnRenamed("active_job_opening_to_applicant_ratio_nulls", "ratio_nulls").select(
        "total_rows", *(f"{name}_nulls" for name in (
            "month", "year", "office_code", "occupation_name", "new_job_openings", "active_job_openings", "ratio"))
    )


def wide_yearly_means(spark: SparkSession, base_dir: str) -> DataFrame:
    """Yearly mean of each wide column per office and occupation; the ratio is averaged too."""
    wide = wide_rows(RawTables(spark, base_dir).indicator_obs)
    return wide.groupBy("year", "office_code", "occupation_name").agg(
        *[F.avg(c).alias(c) for c in DEMAND_COLUMNS.values()]
    )


def first_rows(spark: SparkSession, base_dir: str, n: int = 30) -> DataFrame:
    """The ``n`` earliest wide rows by month, office and occupation (nulls last), a sample."""
    wide = wide_rows(RawTables(spark, base_dir).indicator_obs)
    return wide.orderBy(*[F.col(c).asc_nulls_last() for c in WIDE_KEY]).limit(n)
