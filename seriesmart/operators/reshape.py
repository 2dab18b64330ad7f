"""Projections, filters and reshaping of monthly series tables.

Each function takes and returns DataFrames or columns. Only :func:`deal_out` may start a job, to count rows.
"""

from __future__ import annotations

import datetime as dt
import math
from functools import reduce
from typing import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Rows that one task sorts or groups at most, unless a single series has more.
TASK_ROWS = 500_000


def as_date(value) -> Column:
    """A date literal from a ``date`` or an ISO ``yyyy-MM-dd`` string."""
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value)


def within(df: DataFrame, start, end, column: str = "month") -> DataFrame:
    """Keep rows whose ``column`` lies between ``start`` and ``end``, both inclusive.

    The comparison is on the value as stored, so a mid-month date in the last month of a
    period given as first-of-month dates falls outside. The filter reaches the Parquet scan.
    """
    return df.filter(F.col(column).between(as_date(start), as_date(end)))


def keep_members(df: DataFrame, members: Mapping[str, Iterable]) -> DataFrame:
    """Keep rows whose columns hold the given values, compared exactly (``=`` / ``IN``, ANDed)."""
    condition = F.lit(True)
    for column, values in members.items():
        values = [values] if isinstance(values, str) else list(values)
        condition = condition & F.col(column).isin(values)
    return df.filter(condition)


def unpivot_columns(df: DataFrame, ids: Sequence[str], columns: Mapping[str, object],
                    key: str, value: str) -> DataFrame:
    """Wide to long: one row per input row and listed column whose value is not null.

    ``columns`` maps each wide column to the key it gets in the long form. The cells are expanded
    from one array of (key, value) structs per row, like ``DataFrame.unpivot``, which also keeps
    null cells; they are filtered out afterwards, and zeros stay.
    """
    keyed = [F.struct(F.lit(k).alias("k"), F.col(c).alias("v")) for c, k in columns.items()]
    long = df.select(*ids, F.inline(F.array(*keyed)))
    return long.filter(F.col("v").isNotNull()).withColumnRenamed("k", key).withColumnRenamed("v", value)


def stack(*dfs: DataFrame, pad: bool = False) -> DataFrame:
    """Stack tables by column name, keeping duplicates (``UNION ALL``).

    With ``pad=True`` a column missing from one input is filled with typed nulls.
    """
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=pad), dfs)


def latest_rows(df: DataFrame, keys: Sequence[str], loaded_at: str = "loaded_at") -> DataFrame:
    """The row of each key that was loaded last, whole: its nulls are not filled from earlier rows.

    Of rows loaded at the same time, the one with the largest values stays, so the order of the input
    does not matter. The choice is made before the shuffle as well as after it.
    """
    rest = [name for name in df.columns if name not in (*keys, loaded_at)]
    last = df.groupBy(*keys).agg(F.max(F.struct(loaded_at, *rest)).alias("last"))
    return last.select(*keys, "last.*").select(df.columns)


def deal_out(df: DataFrame, by: Sequence[str], rows: int | None = None) -> DataFrame:
    """Bring the rows of every series (the ``by`` columns) together, in parts small enough for one task each.

    ``rows`` is the number of rows, or a bound for it; without it they are counted. Spark by itself sizes parts by
    their compressed bytes, and series repeat their names so often that few such bytes fill a task's memory.
    Groupings and windows by these columns and others need no further shuffle.
    """
    rows = df.count() if rows is None else rows
    return df.repartition(max(df.sparkSession.sparkContext.defaultParallelism, math.ceil(rows / TASK_ROWS)), *by)


def pivot_metrics(df: DataFrame, keys: Sequence[str], metrics: Mapping[str, str],
                  metric: str = "metric_name", value: str = "value") -> DataFrame:
    """Long to wide in one aggregation: one column per listed metric, the largest non-null value.

    A key holding only unlisted metrics is kept as a row of nulls. Written as conditional
    aggregates, so the plan has one exchange on ``keys`` and partial aggregation before it.
    """
    aggs = [F.max(F.when(F.col(metric) == F.lit(name), F.col(value))).alias(out) for name, out in metrics.items()]
    return df.groupBy(*keys).agg(*aggs)


def rows_as_array(df: DataFrame) -> Column:
    """All rows of a small configuration table as one array of structs, for ``inline``.

    A scalar subquery, so Spark computes it on the executors and gives it to every row.
    """
    return df.agg(F.collect_list(F.struct(*df.columns))).scalar()
