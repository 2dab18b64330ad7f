"""Approximate nearest neighbours through low-dimensional stable projections and kd-trees.

Gaussian (2-stable) projections to a few dimensions scale squared distances by a chi-square
variable. Each block of vectors is indexed by a kd-tree over its projections. A query visits the
leaves in order of their projected distance and checks the original vectors there, until the
chi-square test says that a nearer neighbour would, with the wanted confidence, have shown up.
"""

from __future__ import annotations

from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Vectors and queries that one task holds at a time.
BLOCK_VECTORS, BLOCK_QUERIES = 32768, 4096
LEAF_VECTORS = 128


def chi_square_quantile(p: float, freedom: int) -> float:
    """Wilson and Hilferty's approximation."""
    part = 2 / (9 * freedom)
    return freedom * (1 - part + NormalDist().inv_cdf(p) * part ** 0.5) ** 3


class ProjectionTree:
    """A kd-tree over the projections of some vectors, searched for largest inner products."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, dimensions: int, confidence: float, seed: int):
        self.test = chi_square_quantile(confidence, dimensions)
        squares = np.einsum("ij,ij->i", vectors, vectors)
        # One more coordinate gives all vectors the same length; the nearest then has the largest product.
        self.square = squares.max()
        extended = np.hstack([vectors, np.sqrt(np.maximum(self.square - squares, 0))[:, None]])
        self.axes = np.random.default_rng(seed).standard_normal((extended.shape[1], dimensions))
        low = extended @ self.axes
        leaves, todo = [], [np.argsort(ids, kind="stable")]
        while todo:
            rows = todo.pop()
            if len(rows) <= LEAF_VECTORS:
                leaves.append(rows)
                continue
            axis = np.ptp(low[rows], axis=0).argmax()
            rows = rows[np.argsort(low[rows, axis], kind="stable")]
            todo += [rows[:len(rows) // 2], rows[len(rows) // 2:]]
        order = np.concatenate(leaves)
        self.ids, self.vectors = ids[order], vectors[order]
        self.ends = np.cumsum([len(leaf) for leaf in leaves])
        self.floors = np.array([low[leaf].min(axis=0) for leaf in leaves])
        self.tops = np.array([low[leaf].max(axis=0) for leaf in leaves])

    def search(self, own: int | None, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and inner products of the k best vectors found, apart from that with the id ``own``."""
        low = query @ self.axes[:-1]
        outside = np.maximum(np.maximum(self.floors - low, low - self.tops), 0)
        distances = np.einsum("ij,ij->i", outside, outside)
        order = np.argsort(distances, kind="stable")
        length = query @ query + self.square
        ids, products = self.ids[:0], np.zeros(0)
        at, step = 0, 8
        while at < len(order):
            if len(ids) == k and distances[order[at]] > self.test * max(length - 2 * products[-1], 0):
                break
            places = [slice(self.ends[leaf - 1] if leaf else 0, self.ends[leaf]) for leaf in order[at:at + step]]
            new = np.concatenate([self.ids[place] for place in places])
            ids = np.concatenate([ids, new])
            products = np.concatenate([products, *(self.vectors[place] @ query for place in places)])
            if own is not None:
                ids, products = ids[ids != own], products[ids != own]
            if len(ids) > k:
                near = products >= np.partition(products, -k)[-k]
                ids, products = ids[near], products[near]
            best = np.lexsort([ids, -products])[:k]
            ids, products = ids[best], products[best]
            at, step = at + step, min(2 * step, 32)
        return ids, products


def nearest_vectors(
    vectors: DataFrame, queries: DataFrame, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding",
    dimensions: int = 12, confidence: float = 0.98, seed: int = 0,
) -> DataFrame:
    """Find, for every query, the ``k`` vectors with the largest inner products, its own id apart.

    Both tables hold an integer id and an array of numbers. Returns ``query_id``, ``rank`` (from 1),
    the id column and ``score`` (the inner product in double precision); ties go to the smaller id.
    Vectors that are null, empty, all zero, or hold a null or non-finite value take no part; queries
    meet vectors of their own length only. Rows that repeat an id should be removed before: each
    would count as a neighbour.
    """
    value = F.col(vector_col).cast("array<double>")

    def usable(df: DataFrame) -> DataFrame:
        return df.select(F.col(id_col).alias("id"), value.alias("vector")).filter(
            F.col("id").isNotNull() & (F.size("vector") > 0)
            & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
            & F.exists("vector", lambda x: x != 0)
        ).withColumn("length", F.size("vector"))

    base, asked = usable(vectors), usable(queries)
    blocks = max(1, -(-base.count() // BLOCK_VECTORS))
    query_blocks = max(1, -(-asked.count() // BLOCK_QUERIES))

    def grid(df: DataFrame, own: str, own_blocks: int, other: str, other_blocks: int) -> DataFrame:
        every = F.explode(F.sequence(F.lit(0), F.lit(other_blocks - 1))).alias(other)
        return df.select("*", F.pmod(F.xxhash64("id"), F.lit(own_blocks)).cast("int").alias(own), every)

    def matrix(column: pa.ChunkedArray) -> np.ndarray:
        values = column.combine_chunks()
        return values.flatten().to_numpy().reshape(len(values), -1)

    schema = "query_id bigint, id bigint, score double"
    empty = {name: pa.array([], kind) for name, kind in (("query_id", pa.int64()), ("id", pa.int64()), ("score", pa.float64()))}

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        if not left.num_rows or not right.num_rows:
            return pa.table(empty)
        tree = ProjectionTree(left["id"].to_numpy(), matrix(left["vector"]), dimensions, confidence, seed)
        asked_ids = right["id"].to_numpy()
        found = [tree.search(own, query, k) for own, query in zip(asked_ids, matrix(right["vector"]))]
        return pa.table({
            "query_id": np.repeat(asked_ids, [len(ids) for ids, _ in found]),
            "id": np.concatenate([ids for ids, _ in found]), "score": np.concatenate([s for _, s in found]),
        })

    cell = ["length", "block", "query_block"]
    found = grid(base, "block", blocks, "query_block", query_blocks).groupBy(cell).cogroup(
        grid(asked, "query_block", query_blocks, "block", blocks).groupBy(cell)
    ).applyInArrow(search, schema)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select(
        "query_id", "rank", F.col("id").alias(id_col), "score"
    )
