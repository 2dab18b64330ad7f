"""Near-duplicate detection with MinHash bands and odd sketches, confirmed on full shingle sets.

Documents that agree on a whole band of MinHash values are candidates. Each band value sends its
documents to the group of its smallest one, where odd sketches (parity bitmaps of the MinHash
values) rule out most pairs by the population count of their XOR. What remains is compared on the
full shingle sets. A group reports no pairs, only which documents hang together, so thousands of
copies cost one row each.
"""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesmart.llm.components import connected_components
from seriesmart.llm.rows import map_rows, text_of
from seriesmart.session import materialize

BANDS, ROWS = 26, 5
SKETCH_BITS = 512
#: Sketches rule a pair out below this estimate; the estimate's standard error is about 0.04.
SKETCH_MARGIN = 0.2
#: Shingles and documents that one task compares at a time.
BLOCK_SHINGLES, BLOCK_DOCUMENTS = 4_000_000, 2048
WORDS_AT_ONCE = 1 << 16


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers, one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _series(start: int, n: int) -> np.ndarray:
    return mix(np.arange(start, start + n, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))


BYTE_CODES = _series(1, 256)
FACTORS = (_series(1000, BANDS * ROWS) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
SHIFTS = (_series(2000, BANDS * ROWS) >> np.uint64(32)).astype(np.uint32)
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)


class Shingler:
    """Hashes the distinct word shingles of texts."""

    def __init__(self, words: int):
        self.words = words
        self.powers = self.inverses = np.ones(1, np.uint64)

    def _grow(self, size: int) -> None:
        if size > len(self.powers):
            ones = np.ones(1, np.uint64)
            self.powers, self.inverses = (
                np.concatenate([ones, np.multiply.accumulate(np.full(2 * size, base, np.uint64))])
                for base in (BASE, INVERSE)
            )

    def _hash(self, words: list[bytes], length: int) -> np.ndarray:
        data = np.frombuffer(b" ".join(words) + b" ", np.uint8)
        self._grow(len(data) + 1)
        ends = np.flatnonzero(data == 32)
        starts = np.concatenate([[0], ends[:-1] + 1])[:len(ends) - length + 1]
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(BYTE_CODES[data] * self.powers[:len(data)])])
        return mix((sums[ends[length - 1:]] - sums[starts]) * self.inverses[starts])

    def of(self, text: str) -> np.ndarray:
        """Sorted hashes of the distinct shingles; a shorter text is one shingle, an empty one none."""
        words = text.encode().lower().split()  # bytes: only A-Z and ASCII white space count
        if not words:
            return np.zeros(0, np.uint64)
        length = min(self.words, len(words))
        return np.unique(np.concatenate([
            self._hash(words[at:at + WORDS_AT_ONCE + length - 1], length)
            for at in range(0, len(words) - length + 1, WORDS_AT_ONCE)
        ]))


def minhash(shingles: np.ndarray) -> np.ndarray:
    least = np.full(BANDS * ROWS, 0xFFFFFFFF, np.uint32)
    keys = (shingles >> np.uint64(32)).astype(np.uint32)
    for at in range(0, len(keys), 2048):
        hashed = FACTORS[:, None] * keys[None, at:at + 2048] + SHIFTS[:, None]
        np.minimum(least, hashed.min(axis=1), out=least)
    return least


def band_keys(signature: np.ndarray) -> np.ndarray:
    keys = np.arange(1, BANDS + 1, dtype=np.uint64)
    for column in signature.reshape(BANDS, ROWS).T:
        keys = mix(keys * np.uint64(BASE) + column)
    return keys.view(np.int64)


def odd_sketch(signature: np.ndarray) -> np.ndarray:
    """Each MinHash value flips one bit, so that equal values cancel out in the XOR of two sketches."""
    places = mix(signature + (np.arange(len(signature), dtype=np.uint64) << np.uint64(32))) % np.uint64(SKETCH_BITS)
    odd = np.bincount(places.astype(np.int64), minlength=SKETCH_BITS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.uint64)


def sketch_limit(similarity: float) -> float:
    """The most differing bits expected of two sketches whose sets are this similar."""
    return SKETCH_BITS / 2 * (1 - math.exp(-4 * BANDS * ROWS * (1 - similarity) / SKETCH_BITS))


def link_texts(texts: list[str], visitor: np.ndarray, shingler: Shingler, percent: int) -> np.ndarray:
    """Group number of each text, after linking all pairs of at least ``percent`` similarity.

    If some texts are visitors, only they are compared, each with all the others.
    """
    sets = [shingler.of(text) for text in texts]
    sketches = np.array([odd_sketch(minhash(one)) for one in sets])
    sizes = np.array([len(one) for one in sets])
    ends = np.cumsum(sizes)
    codes = np.unique(np.concatenate(sets), return_inverse=True)[1].astype(np.int32)
    parts = [codes[end - size:end] for end, size in zip(ends, sizes)]
    marked = np.zeros(int(codes.max()) + 1, bool)
    groups = np.arange(len(texts))
    limit = sketch_limit(percent / 100 - SKETCH_MARGIN)
    residents = np.flatnonzero(~visitor)
    for i in np.flatnonzero(visitor) if visitor.any() else range(1, len(texts)):
        others = residents if visitor.any() else np.arange(i)
        near = np.minimum(sizes[others], sizes[i]) * 100 >= np.maximum(sizes[others], sizes[i]) * percent
        others = others[near & (groups[others] != groups[i])]
        others = others[np.bitwise_count(sketches[others] ^ sketches[i]).sum(axis=1) <= limit]
        if not len(others):
            continue
        marked[parts[i]] = True
        starts = np.concatenate([[0], np.cumsum(sizes[others])[:-1]])
        common = np.add.reduceat(marked[np.concatenate([parts[j] for j in others])].astype(np.int64), starts)
        marked[parts[i]] = False
        linked = others[common * 100 >= percent * (sizes[others] + sizes[i] - common)]
        groups[np.isin(groups, groups[linked])] = groups[i]
    return groups


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5, percent: int = 80
) -> DataFrame:
    """Group the documents whose sets of word shingles have a Jaccard similarity of ``percent`` or more.

    Returns one row per input row: the id column, ``n_shingles``, ``component_id`` (the smallest id
    that links lead to, its own included) and ``kept`` (whether it is that one). Null, empty and
    blank texts have no shingles and link with nothing. Rows with equal texts, and rows that share an
    id, are in one group. A null id joins the group of an equal text, but links no others.
    """
    shinglers: list[Shingler] = []

    def shingler() -> Shingler:
        if not shinglers:
            shinglers.append(Shingler(words))
        return shinglers[0]

    def digest(columns):
        ids, texts = columns
        sets = [shingler().of(text) for text in texts]
        keys = [hashlib.blake2b(one.tobytes(), digest_size=16).digest() if len(one) else None for one in sets]
        bands = [band_keys(minhash(one)).tolist() if len(one) else [] for one in sets]
        return [ids, [len(one) for one in sets], keys, bands]

    kind = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("id"), text_of(text_col).alias("text"))
    rows = materialize(map_rows(texts, digest, f"id {kind}, n_shingles bigint, key binary, bands array<bigint>"))
    # One document stands for all with the same set.
    first = rows.filter("key is not null").groupBy("key").agg(
        F.min(F.struct(F.col("id").isNull().alias("unnamed"), "id", "n_shingles", "bands")).alias("first")
    )
    first = materialize(first.select("key", "first.*"))
    banded = first.filter("id is not null").select("id", "n_shingles", F.explode("bands").alias("band"))
    # Summaries are stored before they are joined back, so that the joins can split the largest groups.
    leaders = materialize(
        banded.groupBy("band").agg(F.min("id").alias("leader"), F.max("id").alias("other")).filter("leader <> other")
    )
    members = materialize(banded.join(leaders, "band").select("leader", "id", "n_shingles").distinct())
    needed = F.greatest(F.sum("n_shingles") / BLOCK_SHINGLES, F.count("*") / BLOCK_DOCUMENTS)
    blocks = materialize(members.groupBy("leader").agg(F.ceil(needed).alias("blocks")))
    own = F.pmod(F.xxhash64("id"), "blocks")
    placed = members.join(blocks, "leader").withColumn("own", own)
    # A group's leader is in all of its blocks and so ties them together.
    everywhere = F.when(F.col("id") == F.col("leader"), F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(F.array("own"))
    cells = placed.select("id", "leader", F.explode(everywhere).alias("block"), F.lit(-1).cast("long").alias("guest"), F.lit(False).alias("visitor"))

    schema = f"a {kind}, b {kind}, leader {kind}, block bigint, apart boolean"

    def link(table: pa.Table) -> pa.Table:
        table = table.sort_by("id")
        ids, visitor = table["id"].to_pylist(), table["visitor"].to_numpy()
        groups = link_texts(table["text"].to_pylist(), visitor, shingler(), percent)
        named: dict[int, object] = {}
        leader = table["leader"][0].as_py()
        for one, group in zip(ids, groups):
            named.setdefault(group, one)
        led = {group for one, group in zip(ids, groups) if one == leader}
        return pa.table({
            "a": pa.array([named[group] for group in groups], table["id"].type), "b": table["id"],
            "leader": table["leader"], "block": table["block"], "apart": pa.array([group not in led for group in groups]),
        })

    def linked(cells: DataFrame) -> DataFrame:
        return materialize(
            texts.join(cells.hint("shuffle_hash"), "id").groupBy("leader", "block", "guest").applyInArrow(link, schema)
        )

    links = linked(cells)
    # Documents apart from the leader of a group of several blocks also meet its other blocks.
    apart = links.filter("apart").select("leader", F.col("b").alias("id")).distinct().join(
        placed.filter("blocks > 1"), ["leader", "id"]
    )
    apart = materialize(apart.select("leader", "id", "own", "blocks"))
    edges = links.select("a", "b")
    if not apart.isEmpty():
        guests = apart.select("leader", F.col("own").alias("guest")).distinct()
        hosts = placed.join(guests, "leader").filter("own <> guest").select(
            "id", "leader", F.col("own").alias("block"), "guest", F.lit(False).alias("visitor")
        )
        visits = apart.select(
            "id", "leader", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), F.col("own").alias("guest"),
            F.lit(True).alias("visitor"),
        ).filter("block <> guest")
        edges = edges.union(linked(hosts.union(visits)).select("a", "b"))
    found = connected_components(edges)
    owner = materialize(first.select("key", F.col("id").alias("node")).join(found, "node", "left").select(
        "key", F.coalesce("component", "node").alias("component_id")
    ))
    return rows.join(owner, "key", "left").select(
        F.col("id").alias(id_col), "n_shingles", F.coalesce("component_id", "id").alias("component_id"),
    ).withColumn("kept", F.col(id_col).eqNullSafe(F.col("component_id")))
