"""Data-quality operators. Each returns a DataFrame; the violation finders return only the
offending keys, so an empty result is a pass.

Most are plain grouped or global aggregates, which Spark splits into partial aggregation before
the shuffle and a final merge after it, so a key holding a large share of the rows does not
land whole in one task. The checks of monthly series have nearly as many keys as rows; they deal the
series out first, in parts of bounded size.
"""

from __future__ import annotations

from typing import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesmart.functions.columns import year_of
from seriesmart.operators.reshape import as_date, deal_out, stack


def profile_table(df: DataFrame, name: str, month: str = "month") -> DataFrame:
    """One labelled row: rows, exact distinct months, first and last month.

    Rows are counted per month first, so the profile itself runs over a few months only. An empty
    table gives a row count of 0 and nulls elsewhere.
    """
    stats = df.groupBy(month).agg(F.count(F.lit(1)).alias("rows")).agg(
        F.coalesce(F.sum("rows"), F.lit(0)).cast("long").alias("row_count"),
        F.count(month).alias("distinct_months"),
        F.min(month).alias("first_month"),
        F.max(month).alias("last_month"),
    )
    distinct = F.when(F.col("row_count") > 0, F.col("distinct_months"))
    return stats.select(
        F.lit(name).alias("table_name"), "row_count", distinct.alias("distinct_months"), "first_month", "last_month"
    )


def profile_tables(tables: Mapping[str, DataFrame], month: str = "month") -> DataFrame:
    """:func:`profile_table` for several tables, stacked in the given order."""
    return stack(*[profile_table(df, name, month) for name, df in tables.items()])


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One labelled row count per table."""
    return stack(*[df.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(name).alias("table_name"), "row_count") for name, df in tables.items()])


def incomplete_years(df: DataFrame, month: str = "month", by: Sequence[str] = (), rows: int | None = None) -> DataFrame:
    """Years (per ``by`` group) whose number of distinct month values is not twelve.

    ``rows`` bounds the number of rows of grouped series; without it they are counted.
    """
    dates = df.select(*by, month)
    months = (deal_out(dates, by, rows) if by else dates).distinct()
    counts = months.groupBy(*by, year_of(month).alias("year")).agg(F.count(F.lit(1)).alias("month_count"))
    return counts.filter(F.col("month_count") != 12)


def missing_months(df: DataFrame, by: Sequence[str], start, end, month: str = "month") -> DataFrame:
    """Every unbroken run of calendar months between ``start`` and ``end`` without a row of a series.

    One row per run: the ``by`` columns, ``first_month``, ``last_month`` and ``month_count``. A row covers the
    month of its date. Runs may cross years, and may lie before a series begins or after it ends. Series without
    any row in the period give none. A series is reduced to its covered months before the shuffle, so it
    takes no more room than the calendar.
    """
    first = F.trunc(as_date(start), "month")

    def place(date):
        return F.year(date) * 12 + F.month(date) - F.year(first) * 12 - F.month(first)

    count = place(as_date(end)) + 1
    placed = df.select(*by, place(F.col(month)).alias("_place")).filter((F.col("_place") >= 0) & (F.col("_place") < count))
    covered = placed.groupBy(*by).agg(F.collect_set("_place").alias("_covered"))
    # The months before and after the period close the runs at its ends.
    edges = covered.select(*by, F.concat(F.array(F.lit(-1)), F.array_sort("_covered"), F.array(count)).alias("_edges"))
    runs = F.transform("_edges", lambda at, i: F.struct((at + 1).alias("first"), (F.get("_edges", i + 1) - at - 1).alias("months")))
    return edges.select(*by, F.inline(F.filter(runs, lambda run: run.months > 0))).select(
        *by, F.add_months(first, F.col("first")).alias("first_month"),
        F.add_months(first, F.col("first") + F.col("months") - 1).alias("last_month"), F.col("months").cast("long").alias("month_count"),
    )


def duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keys occurring more than once, with their row counts; nulls in a key group together."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("row_count")).filter(F.col("row_count") > 1)


def series_violations(df: DataFrame, by: Sequence[str], name: str, month: str = "month", rows: int | None = None) -> DataFrame:
    """Number of repeated (series, month) keys and of incomplete years of a table's series, from one pass.

    Two rows: ``check_name``, ``table_name`` and ``violations``, as :func:`duplicate_keys` and
    :func:`incomplete_years` would list them. ``rows`` bounds the number of rows; without it they are counted.
    """
    months = deal_out(df.select(*by, month), by, rows).groupBy(*by, month).agg(F.count("*").alias("rows"))
    years = months.groupBy(*by, year_of(month)).agg(F.count("*").alias("months"), F.count_if(F.col("rows") > 1).alias("repeated"))
    found = years.agg(
        F.coalesce(F.sum("repeated"), F.lit(0)).alias("duplicate_keys"), F.count_if(F.col("months") != 12).alias("incomplete_years"))
    return found.select(F.stack(
        F.lit(2), F.lit("duplicate_keys"), "duplicate_keys", F.lit("incomplete_years"), "incomplete_years"
    ).alias("check_name", "violations")).select("check_name", F.lit(name).alias("table_name"), "violations")


def null_counts(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Total rows and the nulls of each column in one pass.

    Null counts are sums, so an empty input gives ``total_rows`` 0 and null counts.
    """
    columns = list(columns or df.columns)
    return df.agg(
        F.count(F.lit(1)).alias("total_rows"),
        *[F.sum(F.col(c).isNull().cast("long")).alias(f"{c}_nulls") for c in columns],
    )


def group_profile(df: DataFrame, keys: Sequence[str], distinct: Sequence[str], month: str = "month") -> DataFrame:
    """Per group: rows, exact distinct counts of chosen columns, distinct months and month span."""
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("row_count"),
        *[F.count_distinct(c).alias(f"distinct_{c}") for c in distinct],
        F.count_distinct(month).alias("distinct_months"),
        F.min(month).alias("first_month"),
        F.max(month).alias("last_month"),
    )


def check_counts(actual: DataFrame, expected: DataFrame, keys: Sequence[str],
                 actual_col: str = "actual_rows", expected_col: str = "expected_rows") -> DataFrame:
    """Expected keys whose actual count differs, counting 0 for a key with no rows.

    ``actual`` holds ``keys`` and ``actual_col``; ``expected`` holds ``keys`` and ``expected_col``.
    """
    joined = expected.join(actual, list(keys), "left")
    found = F.coalesce(F.col(actual_col), F.lit(0).cast("long"))
    return joined.select(*keys, found.alias(actual_col), F.col(expected_col)).filter(
        F.col(actual_col) != F.col(expected_col)
    )
