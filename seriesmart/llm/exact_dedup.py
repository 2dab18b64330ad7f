"""Exact deduplication by composable polynomial fingerprints, confirmed chunk by chunk.

A text's fingerprint is a polynomial in its bytes, modulo two primes. The fingerprint of two
joined chunks follows from theirs: the first is shifted by the length of the second and added.
Texts of any length are therefore hashed in chunks. Texts with equal fingerprints are then
compared chunk by chunk, so that a chance collision never merges different texts.
"""

from __future__ import annotations

import hashlib

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesmart.llm.rows import map_rows, text_of
from seriesmart.session import materialize

WHITE_SPACE = b" \t\n\x0b\x0c\r"
CHUNK_BYTES = 1 << 16
#: Texts are compared in smaller chunks, so that two equal ones side by side compress to little more than one.
COMPARED_BYTES = 1 << 13
PRIMES = (2147483647, 2147483629)
BASES = (1000003, 998244353)


class Fingerprint:
    """Polynomial hashes of byte strings that combine in any grouping of the chunks."""

    def __init__(self, primes=PRIMES, bases=BASES, chunk_bytes=CHUNK_BYTES):
        self.primes, self.bases, self.chunk_bytes = primes, bases, chunk_bytes
        self.powers = []
        for prime, base in zip(primes, bases):
            powers = np.ones(chunk_bytes, np.uint64)
            for i in range(1, chunk_bytes):
                powers[i] = int(powers[i - 1]) * base % prime
            self.powers.append(powers[::-1])

    def of_chunk(self, chunk: bytes) -> tuple[int, ...]:
        data = np.frombuffer(chunk, np.uint8).astype(np.uint64) + np.uint64(1)
        return tuple(
            int((data * powers[self.chunk_bytes - len(data):]).sum() % np.uint64(prime))
            for prime, powers in zip(self.primes, self.powers)
        )

    def join(self, left: tuple[int, ...], right: tuple[int, ...], right_bytes: int) -> tuple[int, ...]:
        """The fingerprint of left + right."""
        return tuple(
            (a * pow(base, right_bytes, prime) + b) % prime
            for a, b, prime, base in zip(left, right, self.primes, self.bases)
        )

    def of(self, text: bytes) -> int:
        total = (0,) * len(self.primes)
        for start in range(0, len(text), self.chunk_bytes):
            chunk = text[start:start + self.chunk_bytes]
            total = self.join(total, self.of_chunk(chunk), len(chunk))
        value = 0
        for part in total:
            value = value << 31 | part
        return value


def group_copies(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", fingerprint: dict | None = None
) -> DataFrame:
    """Find the texts that are equal apart from white space, and the row of each group that stays.

    Returns one row per input row: the id column, ``keep_id``, ``group_size``, ``kept`` and
    ``text_sha256`` of the text without white space. The row with the most characters stays, then
    the one with the smallest id. Null and empty texts form one group. Rows that repeat an id and
    its text are counted in ``group_size`` and share one decision. ``fingerprint`` holds arguments
    of ``Fingerprint``.
    """
    settings, hashers = fingerprint or {}, []
    kind = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("id"), text_of(text_col).alias("text"))

    def strip(text: str) -> bytes:
        return text.encode().translate(None, WHITE_SPACE)

    def hasher() -> Fingerprint:
        if not hashers:
            hashers.append(Fingerprint(**settings))
        return hashers[0]

    def digest(columns):
        ids, originals = columns
        stripped = [strip(text) for text in originals]
        return [
            ids, [len(text) for text in originals], [hasher().of(text) for text in stripped],
            [len(text) for text in stripped], [hashlib.sha256(text).hexdigest() for text in stripped],
        ]

    def chunks(columns):
        out = [[], [], [], []]
        for text in map(strip, columns[0]):
            mark = hasher().of(text)
            for number, start in enumerate(range(0, len(text), COMPARED_BYTES)):
                for values, value in zip(out, (mark, len(text), number, text[start:start + COMPARED_BYTES])):
                    values.append(value)
        return out

    rows = materialize(map_rows(texts, digest, f"id {kind}, points bigint, mark bigint, bytes bigint, text_sha256 string"))
    same = ["mark", "bytes"]
    # Each task sends on the least and the greatest chunk of every place, however many copies it has.
    # If they differ in the end, different texts share a fingerprint.
    mixed = materialize(
        map_rows(texts.select("text"), chunks, "mark bigint, bytes bigint, number bigint, chunk binary")
        .groupBy(*same, "number").agg(F.min("chunk").alias("least"), F.max("chunk").alias("greatest"))
        .filter("least <> greatest").select(*same).distinct().withColumn("mixed", F.lit(True))
    )
    group = list(same)
    if not mixed.isEmpty():  # equal fingerprints of different texts: their digests tell them apart
        rows = rows.join(mixed, same, "left").withColumn("variant", F.when(F.col("mixed"), F.col("text_sha256")).otherwise(""))
        group.append("variant")
    # Stored first, so that the join can split the largest groups.
    best = materialize(rows.groupBy(group).agg(
        F.min(F.struct((-F.col("points")).alias("fewer"), F.col("id"))).alias("best"), F.count("*").alias("group_size")
    ))
    return rows.join(best, group).select(
        F.col("id").alias(id_col), F.col("best.id").alias("keep_id"), "group_size",
        F.col("id").eqNullSafe(F.col("best.id")).alias("kept"), "text_sha256",
    )
