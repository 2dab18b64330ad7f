"""Groups spelling variants: words one edit apart, found through a reduced alphabet.

Letters are hashed to a few symbols. Two words that differ by one letter then have reduced forms that are
equal or differ by one symbol, and a reduced word has few neighbours: its own form, one symbol less,
one replaced or one more. Each word looks its neighbours up among the reduced forms of all words, and
the original strings decide. Being near is mutual, so a pair is found from its longer word, or from the
one with the larger symbol, and the other half of the neighbourhood need not be sent.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesmart.llm.rows import map_rows, text_of
from seriesmart.session import materialize

#: Runs of Latin letters with at least MIN_LENGTH of them; shorter words have too many neighbours by chance.
MIN_LENGTH = 7
WORD = re.compile(f"[A-Za-zÀ-ÿ]{{{MIN_LENGTH},}}")
MIN_COUNT = 2
#: A form is so many times as frequent as its variant.
RATIO = 10
SYMBOLS = 6
BASE = np.uint64(0x9E3779B97F4A7C15)


def count_words(columns: list[list]) -> list[list]:
    """The words of some texts and their number."""
    counts: Counter[str] = Counter()
    for text in columns[0]:
        counts.update(WORD.findall(text.encode().lower().decode()))  # as bytes, only A-Z are lower-cased
    return [list(counts), list(counts.values())]


def vocabulary(docs: DataFrame, text_col: str = "text", min_count: int = MIN_COUNT) -> DataFrame:
    """(word, n) of all words of seven letters or more that occur at least ``min_count`` times."""
    words = map_rows(docs.select(text_of(text_col)), count_words, "word string, n bigint")
    return words.groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= min_count)


def _symbols(words: list[str], length: int, symbols: int) -> np.ndarray:
    """The reduced words, one per row, with symbols from 1."""
    points = np.frombuffer("".join(words).encode("utf-32-le"), "<u4").astype(np.uint64).reshape(-1, length)
    return (points * BASE >> np.uint64(40)) % np.uint64(symbols) + np.uint64(1)


def neighbourhood(words: list[str], symbols: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The key of each reduced word; and for all its neighbours, the word's place and the neighbour's key.

    The words' own forms come first, then those with one symbol less, then those with one symbol replaced
    by a smaller one. Keys are polynomials in the symbols, so that an edit changes them by a few terms.
    """
    own = np.zeros(len(words), np.uint64)
    places, near = [np.arange(len(words))], [own]
    lengths = np.array([len(word) for word in words])
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        codes = _symbols([words[row] for row in rows], length, symbols)
        powers = np.multiply.accumulate(np.append(np.uint64(1), np.full(length - 1, BASE)))[::-1]
        terms = codes * powers
        own[rows] = whole = terms.sum(axis=1, dtype=np.uint64)
        whole = whole[:, None]
        # Without the symbol at some place, those before it move by one. Of equal symbols in a row, the last goes.
        before = np.cumsum(codes[:, :-1] * powers[1:], axis=1, dtype=np.uint64)
        shorter = np.hstack([np.zeros_like(whole), before]) + whole - np.cumsum(terms, axis=1, dtype=np.uint64)
        last = np.hstack([codes[:, :-1] != codes[:, 1:], np.ones((len(rows), 1), bool)])
        places.append(rows[np.nonzero(last)[0]])
        near.append(shorter[last])
        for less in range(1, symbols):
            some = codes > less
            places.append(rows[np.nonzero(some)[0]])
            near.append((whole - np.uint64(less) * powers)[some])
    return own, np.concatenate(places), np.concatenate(near)


def near_words(words: DataFrame, symbols: int = SYMBOLS) -> DataFrame:
    """The pairs of words (word, n) that differ by one letter, each pair once: (a, a_n, b, b_n)."""

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = neighbourhood(batch.column(0).to_pylist(), symbols)[0]
            yield pa.RecordBatch.from_arrays([pa.array(own.view(np.int64)), *batch.columns], names=["key", "b", "b_n"])

    def sent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, places, near = neighbourhood(batch.column(0).to_pylist(), symbols)
            same = np.arange(len(near)) < batch.num_rows
            yield pa.RecordBatch.from_arrays(
                [pa.array(near.view(np.int64)), pa.array(same), *batch.take(pa.array(places)).columns],
                names=["key", "same", "a", "a_n"],
            )

    words = words.select("word", "n")
    left = words.mapInArrow(sent, "key bigint, same boolean, a string, a_n bigint")
    right = words.mapInArrow(keyed, "key bigint, b string, b_n bigint")
    # Words of the same form find each other both ways.
    once = ~F.col("same") | (F.col("a") < F.col("b"))
    return left.join(right, "key").filter(once & (F.levenshtein("a", "b", 1) == 1)).select("a", "a_n", "b", "b_n")


def follow(forms: DataFrame) -> DataFrame:
    """(word, root): where each word of ``forms`` (word, form) ends up if forms are followed to the last.

    Every round doubles the steps taken. Forms are ever more frequent, so there are no circles.
    """
    roots = materialize(forms.select("word", F.col("form").alias("root")))
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        further = materialize(roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"))
        roots = further.select("word", "root")
        if further.filter("next IS NOT NULL").isEmpty():
            return roots


def group_variants(
    docs: DataFrame, text_col: str = "text", min_count: int = MIN_COUNT, ratio: int = RATIO, symbols: int = SYMBOLS
) -> DataFrame:
    """Find the usual spelling of every word that looks like a variant of a far more frequent one.

    Words are runs of seven or more Latin letters, A-Z lower-cased, with at least ``min_count`` occurrences.
    Returns one row per word: ``word``, ``n`` (its occurrences), ``n_near`` (the words one letter away), ``form`` and
    ``form_n`` (the most frequent of these, if it is ``ratio`` times as frequent; of several, the first by
    code point) and ``root`` (the last of the forms that lead on from the word, or the word itself). Null and
    empty texts have no words, and repeated rows count again. More ``symbols`` mean fewer pairs to compare and
    more neighbours to send.
    """
    words = materialize(vocabulary(docs, text_col, min_count))
    pairs = near_words(words, symbols)
    # Each pair counts for both of its words.
    both = F.array(
        F.struct(F.col("a").alias("word"), F.col("a_n").alias("n"), F.col("b").alias("near"), F.col("b_n").alias("near_n")),
        F.struct(F.col("b").alias("word"), F.col("b_n").alias("n"), F.col("a").alias("near"), F.col("a_n").alias("near_n")),
    )
    usual = F.when(F.col("near_n") >= ratio * F.col("n"), F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("form")))
    found = materialize(
        pairs.select(F.inline(both)).groupBy("word").agg(F.count("*").alias("n_near"), F.min(usual).alias("usual"))
        .select("word", "n_near", "usual.form", (-F.col("usual.less")).alias("form_n"))
    )
    roots = follow(found.filter("form IS NOT NULL"))
    return words.join(found, "word", "left").join(roots, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form", "form_n",
        F.coalesce("root", "word").alias("root"),
    )
