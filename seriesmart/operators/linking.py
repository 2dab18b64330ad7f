"""Scale factors for export groups without a usable anchor, through the other series of their family.

Two groups that hold the same keyword measure it on two scales, so each common keyword tells how their
factors relate. Taken together, these relations form a graph over the groups of a family. The unknown factors
are the weighted least squares solution on their logarithms, with the known factors held fixed.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesmart.operators.calibration import BASE, RESCALED, ROLE_NAME, anchor_factors
from seriesmart.session import store

FOUND = "export_id bigint, factor double, error double"


def group_links(staged: DataFrame, groups: DataFrame, known: DataFrame) -> DataFrame:
    """The relations of every group without a factor: family_id, a, b, b_factor, n and difference.

    ``known`` holds export_id and factor, null if unknown. ``difference`` is the logarithm of a's mean over
    b's, in their n common months. Relations between two known groups settle nothing and are left out, and so
    are families without an unknown group. Each pair of unknown groups is given once.
    """
    members = groups.filter(F.col("role").isin(BASE, RESCALED)).select("export_id", "family_id").join(known, "export_id")
    months = staged.filter(F.col("keyword_type") == ROLE_NAME).groupBy("export_id", "keyword", "month").agg(
        F.sum("trend_value").alias("total"), F.count("*").alias("rows")
    )
    lost = members.filter(F.col("factor").isNull())
    concerned = members.join(lost.select("family_id").distinct(), "family_id", "left_semi")
    held = store(months.join(concerned, "export_id"), "linked-series")

    def side(name: str) -> DataFrame:
        return held.select("family_id", "keyword", "month", *(F.col(c).alias(f"{name}_{c}") for c in ("export_id", "factor", "total", "rows")))

    pair = F.when(F.col("b_factor").isNull(), F.col("a_export_id") < F.col("b_export_id")).otherwise(F.col("b_factor") > 0)
    common = side("a").filter("a_factor IS NULL").join(side("b"), ["family_id", "keyword", "month"]).filter(pair)
    means = common.groupBy("family_id", "keyword", F.col("a_export_id").alias("a"), F.col("b_export_id").alias("b"), "b_factor").agg(
        F.count("*").alias("n"), (F.sum("a_total") / F.sum("a_rows")).alias("a_mean"), (F.sum("b_total") / F.sum("b_rows")).alias("b_mean")
    )
    return means.filter("a_mean > 0 AND b_mean > 0").select("family_id", "a", "b", "b_factor", "n", F.ln(F.col("a_mean") / F.col("b_mean")).alias("difference"))


def solve_family(links: pd.DataFrame) -> pd.DataFrame:
    """Factors and errors of one family's groups that its links (see ``group_links``) join to a known factor."""
    between = links["b_factor"].isna().to_numpy()
    a, b, n = links["a"].to_numpy(), links["b"].to_numpy(), links["n"].to_numpy(float)
    # What ln f(a) should be, less ln f(b) if that is unknown too.
    wanted = np.where(between, 0, np.log(links["b_factor"].fillna(1).to_numpy(float))) - links["difference"].to_numpy()
    joined, size = set(a[~between]), -1
    while len(joined) > size:
        size = len(joined)
        joined |= {other for one, near in zip(a[between], b[between]) if one in joined or near in joined for other in (one, near)}
    ids = np.array(sorted(joined), dtype=np.int64)
    used = np.isin(a, ids)
    a, b, n, wanted, between = a[used], b[used], n[used], wanted[used], between[used]
    rows, left = np.arange(len(a)), np.searchsorted(ids, a)
    right = np.searchsorted(ids, b[between])
    # Normal equations: a row and a column for each unknown group.
    matrix, vector = np.zeros((len(ids), len(ids))), np.zeros(len(ids))
    np.add.at(matrix, (left, left), n)
    np.add.at(vector, left, n * wanted)
    np.add.at(matrix, (right, right), n[between])
    np.add.at(matrix, (left[between], right), -n[between])
    np.add.at(matrix, (right, left[between]), -n[between])
    np.add.at(vector, right, -(n * wanted)[between])
    logs = np.linalg.solve(matrix, vector) if len(ids) else vector
    rest = logs[left] - wanted
    rest[rows[between]] -= logs[right]
    squares, weights = np.zeros(len(ids)), np.zeros(len(ids))
    for places, some in ((left, slice(None)), (right, between)):
        np.add.at(squares, places, (n * rest ** 2)[some])
        np.add.at(weights, places, n[some])
    return pd.DataFrame({"export_id": ids, "factor": np.exp(logs), "error": np.sqrt(squares / np.maximum(weights, 1))})


def linked_factors(staged: DataFrame, groups: DataFrame) -> DataFrame:
    """The factor of every rescaled group, through its anchor or else through other shared series.

    One row per group: ``export_id``, ``family_id``, ``factor``, ``link`` (``anchor``, ``shared`` or ``none``) and
    ``error``, for shared links the weighted root mean square of the differences that remain between the
    logarithms. A group that no chain of links joins to a known factor has none. Families are solved side by
    side; what meets in one task is one row per pair of groups and keyword, not their months.
    """
    anchored = store(anchor_factors(staged, groups).select("export_id", "family_id", "factor"), "anchor-factors")
    base = groups.filter(F.col("role") == BASE).select("export_id", F.lit(1.0).alias("factor"))
    links = group_links(staged, groups, base.union(anchored.select("export_id", "factor")))
    found = links.groupBy("family_id").applyInPandas(solve_family, FOUND).withColumnRenamed("factor", "shared")
    return anchored.join(found, "export_id", "left").select(
        "export_id", "family_id", F.coalesce("factor", "shared").alias("factor"),
        F.when(F.col("factor").isNotNull(), "anchor").when(F.col("shared").isNotNull(), "shared").otherwise("none").alias("link"),
        F.when(F.col("factor").isNull(), F.col("error")).alias("error"),
    )
