"""Mixing sources to target weights by pivotal dependent rounding.

Every document should be taken target / size of its source times. The whole part is certain; the
fraction is rounded in pairs: two documents exchange words at random, without changing their sum,
until one of them has a whole number of copies. Groups of bounded size do this in parallel and pass
one unfinished document each to the next level, so that each source ends with a single document to
round, and misses its target by half of that document at most.
"""

from __future__ import annotations

import random

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seriesmart.session import materialize

#: Words are runs of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
GROUP_ROWS = 4096
EDGE = 1e-9


def source_targets(sizes: DataFrame, weights: tuple[float, ...], most: float) -> DataFrame:
    """The number of words to take from each source: (source, source_size, target).

    ``sizes`` has one row per source. Sources take the weights in the order of their names by code
    point, null last, starting over when the weights run out. A source gives at most ``most`` times
    its size; what it cannot give is shared by weight among the others.
    """
    order = Window.orderBy(F.col("source").isNull(), F.encode("source", "utf-8"))
    place = (F.row_number().over(order) - 1) % len(weights)
    weighted = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), (place + 1).cast("int")))
    # Sources reach their limit in the order of limit / weight. One is full if an even share of what
    # the earlier ones leave over would exceed its limit.
    everyone = Window.partitionBy(F.lit(0))
    earlier = everyone.orderBy(F.col("limit") / F.col("weight"), "weight", "source").rowsBetween(Window.unboundedPreceding, -1)
    total = F.sum("source_size").over(everyone)
    shared = (
        weighted.withColumn("limit", F.col("source_size") * float(most))
        .withColumn("left", total - F.coalesce(F.sum("limit").over(earlier), F.lit(0.0)))
        .withColumn("open", F.sum("weight").over(everyone) - F.coalesce(F.sum("weight").over(earlier), F.lit(0.0)))
        .withColumn("full", F.col("limit") * F.col("open") < F.col("left") * F.col("weight"))
    )
    given = F.sum(F.when(F.col("full"), F.col("limit")).otherwise(0.0)).over(everyone)
    open_weight = F.sum(F.when(F.col("full"), 0.0).otherwise(F.col("weight"))).over(everyone)
    return shared.withColumn(
        "target", F.when(F.col("full"), F.col("limit")).otherwise((total - given) * F.col("weight") / open_weight)
    ).select("source", "source_size", "target")


def settle(rows: list[list], rng: random.Random, last: bool) -> None:
    """Round the fractions of [size, fraction] rows in place, leaving at most one unfinished.

    The sum of size * fraction stays the same, and so does each fraction's expected value. With
    ``last``, the remaining one goes to its nearest whole number.
    """
    open_row = None
    for row in rows:
        if open_row is None:
            open_row = row
            continue
        (a, x), (b, y) = open_row, row
        up, down = min((1 - x) * a, y * b), min(x * a, (1 - y) * b)
        moved = up if rng.random() * (up + down) < down else -down
        for one, change in ((open_row, moved), (row, -moved)):
            one[1] += change / one[0]
            if one[1] < EDGE or one[1] > 1 - EDGE:
                one[1] = float(round(one[1]))
        unfinished = [one for one in (open_row, row) if 0 < one[1] < 1]
        open_row = unfinished[0] if unfinished else None
    if last and open_row is not None:
        open_row[1] = float(open_row[1] >= 0.5)


def mix_sources(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
    weights: tuple[float, ...] = (5, 2, 1), most: float = 3, seed: int = 0,
) -> DataFrame:
    """Decide how many copies of each document the mix takes.

    Returns one row per input row: the id column, ``size`` (its words), ``source_size``, ``target``
    (both of its source) and ``copies``. No document is taken more than ceil(``most``) times, and
    reruns over the same rows agree, however they are partitioned. Null and empty texts have size 0
    and no copies. Null is a source of its own. Repeated rows are rounded one by one.
    """
    sized = materialize(docs.select(
        F.col(id_col).alias("id"), F.col(source_col).cast("string").alias("source"),
        F.coalesce(F.regexp_count(F.col(text_col).cast("string"), F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
    ))
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n"))
    targets = materialize(source_targets(sources.drop("n"), weights, most).join(
        sources.select(F.col("source").alias("s"), "n"), F.col("source").eqNullSafe(F.col("s"))
    ).drop("s"))
    ratio = F.when(F.col("size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    rows = sized.join(targets.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s"))).drop("s").select(
        "*", F.floor(ratio + EDGE).alias("whole"),
    ).withColumn("part", F.greatest(ratio - F.col("whole"), F.lit(0.0))).withColumn(
        "groups", F.ceil(F.col("n") / GROUP_ROWS)
    ).withColumn("bucket", F.pmod(F.xxhash64("id", F.lit(seed)), "groups")).drop("n")
    is_open = (F.col("part") > EDGE) & (F.col("part") < 1 - EDGE)
    groups = targets.agg(F.max(F.ceil(F.col("n") / GROUP_ROWS))).first()[0] or 0
    done, level = [rows.filter(~is_open)], 0
    rows = rows.filter(is_open)

    def run(last: bool, level: int):
        def settle_group(frame: pd.DataFrame) -> pd.DataFrame:
            frame = frame.sort_values(["size", "id"], ascending=[False, True], kind="stable")
            source, bucket = frame["source"].iloc[0], frame["bucket"].iloc[0]
            pairs = [[size, part] for size, part in zip(frame["size"].tolist(), frame["part"].tolist())]
            settle(pairs, random.Random(f"{seed}/{level}/{source!r}/{bucket}"), last)
            return frame.assign(part=[part for _, part in pairs])
        return settle_group

    while groups:
        last = groups == 1
        settled = rows.groupBy("source", "bucket").applyInPandas(run(last, level), rows.schema)
        if last:
            done.append(settled)
            break
        settled = materialize(settled)
        done.append(settled.filter(~is_open))
        rows = settled.filter(is_open).withColumn("groups", F.ceil(F.col("groups") / GROUP_ROWS)).withColumn(
            "bucket", F.pmod("bucket", "groups")
        )
        groups, level = -(-groups // GROUP_ROWS), level + 1
    out = done[0]
    for more in done[1:]:
        out = out.unionByName(more)
    return out.select(
        F.col("id").alias(id_col), "size", "source_size", "target",
        (F.col("whole") + F.round("part")).cast("long").alias("copies"),
    )
