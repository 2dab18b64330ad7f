"""Analyses of monthly demand: national totals, seasonal adjustment, and what leads or follows it.

A month may hold several rows of one value. The largest that is not null then counts.
"""

from __future__ import annotations

from typing import Mapping, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seriesmart.functions.columns import strip_outer_space
from seriesmart.operators.reshape import deal_out, pivot_metrics
from seriesmart.session import store

#: The columns that tell indicator series apart.
SERIES_KEY = ("office_code", "occupation_name", "metric_name")
#: Longest lead and lag in months, and the months that a correlation needs.
MOST_LAG, LEAST_MONTHS = 12, 24


def month_number(date) -> Column:
    """Months since the year 0, so that neighbouring months differ by one."""
    return F.year(date) * 12 + F.month(date)


def stripped(obs: DataFrame) -> DataFrame:
    return obs.withColumn("occupation_name", strip_outer_space("occupation_name"))


def national_totals(obs: DataFrame, columns: Mapping[str, str], ratio: str, of: tuple[str, str]) -> DataFrame:
    """Add up all offices per month and occupation.

    ``columns`` maps each metric to its column. ``ratio`` names one more column: the sum of ``of[0]`` over
    that of ``of[1]``, both over the offices that have both, and null if there are none or the divisor is 0.
    A sum is null if no office has a value. ``office_count`` counts the offices with any row.
    """
    offices = pivot_metrics(stripped(obs), ["month", "occupation_name", "office_code"], columns)
    both = F.col(of[0]).isNotNull() & F.col(of[1]).isNotNull()
    return offices.groupBy("month", "occupation_name").agg(
        *(F.sum(name).alias(name) for name in columns.values()),
        F.try_divide(F.sum(F.when(both, F.col(of[0]))), F.sum(F.when(both, F.col(of[1])))).alias(ratio),
        F.count("*").alias("office_count"),
    )


def numbered_names(obs: DataFrame) -> DataFrame:
    """Every pair of occupation, without outer white space, and metric in ``obs``, with its number ``_names``.

    ``_spellings`` lists the occupation's names as they stand in ``obs``. The table is stored, so that the numbers stay and
    Spark knows its size.
    """
    found = obs.select("occupation_name", "metric_name").distinct().withColumn("_spelling", F.struct("occupation_name"))
    pairs = stripped(found).groupBy("occupation_name", "metric_name").agg(F.collect_list("_spelling").alias("_spellings"))
    return store(pairs.withColumn("_names", F.monotonically_increasing_id()), "series-names")


def adjust_seasonality(obs: DataFrame, rows: int | None = None) -> DataFrame:
    """Take the yearly pattern out of every series by classical multiplicative decomposition.

    One row per series and month with a value: ``value``; ``trend``, the yearly mean centred on the month, null
    without the six months on both sides; ``seasonal_factor`` of the calendar month, null if the series lacks one
    of the twelve; and ``adjusted_value``, null if the factor is null or 0. Series are dealt out once, and every
    step runs where they lie. ``rows`` bounds the number of observations; without it they are counted.

    The names of occupations and metrics take more room than the values, and are few. They are stored with a number
    first, which stands for them until the end.
    """
    valued = obs.filter(F.col("value").isNotNull())
    names = numbered_names(valued)
    spellings = names.select("_names", F.explode("_spellings").alias("_spelling"), F.col("metric_name").alias("_metric"))
    numbered = valued.join(
        spellings, F.col("occupation_name").eqNullSafe(F.col("_spelling.occupation_name")) & F.col("metric_name").eqNullSafe(F.col("_metric")))
    by = ["office_code", "_names"]
    series = Window.partitionBy(*by)
    near = series.orderBy("_number")
    monthly = (
        deal_out(numbered.select("month", *by, "value"), by, rows).groupBy("month", *by)
        .agg(F.max("value").alias("value")).withColumn("_number", month_number("month"))
    )
    year, inner = near.rangeBetween(-6, 6), near.rangeBetween(-5, 5)
    trend = F.when(F.count("value").over(year) == 13, (F.sum("value").over(year) + F.sum("value").over(inner)) / 24)
    detrended = monthly.withColumn("trend", trend).withColumn("_ratio", F.when(F.col("trend") > 0, F.col("value") / F.col("trend")))
    raw = F.array(*(F.avg(F.when(F.month("month") == number, F.col("_ratio"))).over(series) for number in range(1, 13)))
    whole = F.when(~F.exists("_raw", lambda one: one.isNull()), F.aggregate("_raw", F.lit(0.0), lambda total, one: total + one) / 12)
    return detrended.withColumn("_raw", raw).withColumn("seasonal_factor", F.try_divide(F.get("_raw", F.month("month") - 1), whole)).join(names, "_names").select(
        "month", *SERIES_KEY, "value", "trend", "seasonal_factor", F.try_divide("value", "seasonal_factor").alias("adjusted_value")
    )


def yearly_changes(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """(by..., number, change): each month's value minus that of twelve months earlier, where both exist."""
    earlier = Window.partitionBy(*by).orderBy("number").rangeBetween(-12, -12)
    return df.select(*by, "number", (F.col("value") - F.first("value").over(earlier)).alias("change")).filter("change IS NOT NULL")


def best_lags(searched: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The lag of the strongest correlation, the correlation and its months, per row of ``searched`` and of ``wanted``.

    Both hold one change per month, or NaN. ``wanted`` begins ``MOST_LAG`` months earlier and ends as much later. Where no
    lag counts, there are 0 months.
    """
    shape = (len(searched), len(wanted))
    lags, best, months = np.zeros(shape, "int32"), np.zeros(shape), np.zeros(shape, "int64")
    width = searched.shape[1]
    for at, row in enumerate(wanted):
        # Of equally strong lags the first tried stays: the one nearest 0, then the positive one.
        for lag in sorted(range(-MOST_LAG, MOST_LAG + 1), key=lambda lag: (abs(lag), -lag)):
            demand = row[MOST_LAG + lag:MOST_LAG + lag + width]
            held = ~np.isnan(demand)
            x, both = searched[:, held], ~np.isnan(searched[:, held])
            y = np.where(both, demand[held], np.nan)
            count = both.sum(axis=1)
            usable = count >= LEAST_MONTHS
            x, y, count = x[usable], y[usable], count[usable]
            if not len(x):
                continue
            moves = (np.nanmin(x, axis=1) < np.nanmax(x, axis=1)) & (np.nanmin(y, axis=1) < np.nanmax(y, axis=1))
            places = np.flatnonzero(usable)[moves]
            x, y, count = x[moves], y[moves], count[moves]
            x, y = (np.nan_to_num(side - np.nanmean(side, axis=1, keepdims=True)) for side in (x, y))
            found = (x * y).sum(axis=1) / np.sqrt((x * x).sum(axis=1) * (y * y).sum(axis=1))
            better = (months[places, at] == 0) | (np.abs(found) > np.abs(best[places, at]))
            places = places[better]
            lags[places, at], best[places, at], months[places, at] = lag, found[better], count[better]
    return lags, best, months


def lead_and_lag(series: DataFrame, demand: DataFrame, by: Sequence[str], rows: int | None = None) -> DataFrame:
    """By how many months each series leads the demand, and how closely their yearly changes agree.

    ``series`` holds the ``by`` columns, month and value; ``demand`` holds metric_name, office_code, month and
    value. A change of demand is the mean over the offices that have one. Every lag of up to a year is tried; those with
    fewer than 24 months or with changes that are all equal don't count. One row per series and metric: the lag
    with the strongest correlation (ties to the one nearest 0, then the positive one), ``correlation`` and
    ``month_count``. Positive lags mean that the series leads.

    The demand is one short series per metric, whatever the number of offices; it is computed at once and sent to every
    task, which compares whole series with it. ``rows`` bounds the number of rows of ``series``; without it they are counted.
    """
    number = month_number("month")
    offices = ["metric_name", "office_code"]
    changes = yearly_changes(demand.groupBy(*offices, number.alias("number")).agg(F.max("value").alias("value")), offices)
    wanted = changes.groupBy("metric_name", "number").agg(F.avg("change").alias("change")).collect()
    names = sorted({row.metric_name for row in wanted})
    first, last = (pick((row.number for row in wanted), default=0) for pick in (min, max))
    # Searches count from MOST_LAG months before the first change of demand to as many after the last.
    start, width = first - MOST_LAG, last - first + 1 + 2 * MOST_LAG
    table = np.full((len(names), width + 2 * MOST_LAG), np.nan)
    for row in wanted:
        table[names.index(row.metric_name), row.number - first + 2 * MOST_LAG] = row.change

    @F.pandas_udf("lag array<int>, correlation array<double>, month_count array<bigint>")
    def compare(numbers: pd.Series, values: pd.Series) -> pd.DataFrame:
        monthly = np.full((len(numbers), width + 12), np.nan)
        places = np.concatenate(numbers.to_list()) - start + 12
        known = (places >= 0) & (places < width + 12)
        monthly[np.repeat(np.arange(len(numbers)), numbers.str.len())[known], places[known]] = np.concatenate(values.to_list())[known]
        found = best_lags(monthly[:, 12:] - monthly[:, :-12], table)
        return pd.DataFrame(dict(zip(("lag", "correlation", "month_count"), map(list, found))))

    monthly = deal_out(series.select(*by, number.alias("number"), "value"), by, rows).groupBy(*by, "number").agg(F.avg("value").alias("value"))
    whole = monthly.filter("value IS NOT NULL").groupBy(*by).agg(F.collect_list(F.struct("number", "value")).alias("months"))
    compared = whole.select(*by, compare("months.number", "months.value").alias("found"))
    metrics = F.array(*map(F.lit, names)).cast("array<string>").alias("metric_name")
    return compared.select(*by, F.inline(F.arrays_zip(metrics, "found.lag", "found.correlation", "found.month_count"))).toDF(
        *by, "metric_name", "lag", "correlation", "month_count").filter("month_count > 0")
