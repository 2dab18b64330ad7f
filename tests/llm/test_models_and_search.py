"""Toxicity on held-out texts, source mixing against its targets, and search against brute force."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest

from seriesmart.llm import source_mixing
from seriesmart.llm.source_mixing import mix_sources
from seriesmart.llm.toxicity import BITS, DISCOUNT, ORDER, log_ratios, ngrams, sample_labels, score_toxicity, train
from seriesmart.llm.vector_search import nearest_vectors
from tests.llm.documents import ODD, documents, words


def test_toxicity_of_held_out_texts(spark):
    """Toxic texts hold a few words with a made-up stem; the held-out ones use endings never seen."""
    rng, texts = random.Random(1), []
    for at in range(400):
        text = words(at, rng.randrange(20, 80), 3000)
        if at % 4 == 0:
            for _ in range(3):
                text[rng.randrange(len(text))] = "lisdroc" + words(at + 999, 1)[0][:3]
        texts.append(" ".join(text))
    docs = documents(spark, [*enumerate(texts), *((key and key + 1000, text) for key, text in ODD)])
    labels = spark.createDataFrame([(at, int(at % 4 == 0)) for at in range(300)] + [(None, 1), (5, None)], "doc_id bigint, toxic int")
    model = train(docs, sample_labels(labels, "doc_id", "toxic"))
    scores = score_toxicity(docs, model).select("doc_id", "toxicity").collect()
    assert len(scores) == 400 + len(ODD) and all(0 <= row.toxicity <= 1 for row in scores)
    right = [(row.toxicity >= 0.5) == (row.doc_id % 4 == 0) for row in scores if row.doc_id is not None and 300 <= row.doc_id < 400]
    assert len(right) == 100 and np.mean(right) >= 0.95


def test_toxicity_keeps_every_ngram(spark):
    """Texts of many different characters, made up, have far more n-grams than a small vocabulary."""
    rng = random.Random(8)
    texts = ["".join(chr(rng.randrange(0x4E00, 0x5E00)) for _ in range(400)) for _ in range(100)]
    docs = documents(spark, [f"{text} {text}" for text in texts])
    labels = spark.createDataFrame([(at, at % 2) for at in range(100)], "doc_id bigint, toxic int")
    sample = sample_labels(labels, "doc_id", "toxic")
    model = train(docs, sample)
    tuning = {row.id for row in sample.filter("pmod(xxhash64(id, 1), 5) = 0").collect()}
    expected = np.unique(np.concatenate([ngrams(text)[3:] for at, text in enumerate(texts) if at not in tuning]))
    assert len(expected) > 25_000 and np.isin(expected, model.keys).all()
    assert (model.ratios[np.searchsorted(model.keys, expected)] != 0).all()


def test_log_ratios_match_a_plain_model(spark):
    """Interpolated Kneser-Ney in plain Python, on random counts."""
    rng, size = random.Random(5), 1 << BITS
    letters = [33, 34, 35, 36]
    counts = {}
    for _ in range(120):
        key = 0
        for _ in range(ORDER):
            key = key * size + rng.choice(letters)
        toxic, plain = rng.choice([0, 0, 1, 2.5]), rng.choice([0, 0, 1, 4])
        counts[key] = (toxic, plain, toxic + plain + rng.choice([1, 3]))
    before = Counter(key % size ** (ORDER - 1) for key in counts)

    def likelihood(at, key, backoff):
        same = [one[at] for other, one in counts.items() if other // size == key // size]
        if not sum(same):
            return backoff
        return (max(counts.get(key, (0, 0, 0))[at] - DISCOUNT, 0) + sum(min(one, DISCOUNT) for one in same) * backoff) / sum(same)

    def ratio(key):
        low = key % size ** (ORDER - 1)
        others = [count for other, count in before.items() if other // size == low // size]
        backoff = (before[low] - DISCOUNT + DISCOUNT * len(others) / size) / sum(others) if before[low] else 1 / size
        shared = likelihood(2, key, backoff)
        return math.log(likelihood(0, key, shared) / likelihood(1, key, shared))

    table = spark.createDataFrame(
        [(key, *(float(one) for one in some), some[0] + some[1] > 0) for key, some in counts.items()],
        "key bigint, toxic double, plain double, total double, labelled boolean")
    seen, unseen = (dict(map(tuple, part.collect())) for part in log_ratios(table))
    assert set(seen) == {key for key, some in counts.items() if some[0] + some[1]} and len(seen) > 50
    assert all(math.isclose(value, ratio(key), abs_tol=1e-9) for key, value in seen.items())
    for context, value in unseen.items():  # followed by a letter that nothing has
        assert math.isclose(value, ratio(context * size + 99), abs_tol=1e-9)


def test_toxicity_without_labels(spark):
    docs = documents(spark, ODD)
    labels = spark.createDataFrame([], "doc_id bigint, toxic int")
    model = train(docs, sample_labels(labels, "doc_id", "toxic"))
    assert {row.toxicity for row in score_toxicity(docs, model).collect()} == {score_toxicity(docs, model).first().toxicity}


@pytest.mark.parametrize("group_rows", [source_mixing.GROUP_ROWS, 7])
def test_mix_meets_its_targets(spark, monkeypatch, group_rows):
    monkeypatch.setattr(source_mixing, "GROUP_ROWS", group_rows)  # small groups need several levels
    rng = random.Random(3)
    texts = [" ".join(words(at, rng.randrange(1, 60))) for at in range(600)] + [None, ""]
    sources = [("b" if at % 2 else "a" if at % 3 else "Z" if at % 5 else None) for at in range(602)]
    got = mix_sources(documents(spark, texts, sources)).collect()
    again = mix_sources(documents(spark, texts, sources).repartition(5)).collect()
    assert sorted((row.doc_id, row.copies) for row in got) == sorted((row.doc_id, row.copies) for row in again)
    size, taken, target = {}, {}, {}
    for row in got:
        source = sources[row.doc_id]
        assert row.size == len((texts[row.doc_id] or "").split()) and 0 <= row.copies <= 3
        size[source] = size.get(source, 0) + row.size
        taken[source] = taken.get(source, 0) + row.size * row.copies
        target[source] = row.target
    # Z, a, b and null weigh 5, 2, 1 and 5; Z and null stop at three times their size.
    total = sum(size.values())
    rest = total - 3 * size["Z"] - 3 * size[None]
    expected = {"Z": 3 * size["Z"], None: 3 * size[None], "a": rest * 2 / 3, "b": rest / 3}
    assert all(abs(target[source] - expected[source]) < 1e-6 for source in expected)
    assert all(abs(taken[source] - target[source]) <= 60 for source in target)


def test_mix_of_odd_rows(spark):
    assert mix_sources(documents(spark, ODD)).count() == len(ODD)
    assert mix_sources(documents(spark, [(1, None), (2, "")])).count() == 2
    assert mix_sources(documents(spark, [])).count() == 0


def test_search_recall(spark):
    rng = np.random.default_rng(4)
    vectors = rng.standard_normal((3000, 24)) * rng.uniform(0.5, 2, (3000, 1))
    vectors[7] = vectors[8]  # a tie
    rows = [(at, vector.tolist(), 0) for at, vector in enumerate(vectors)]
    odd = [(9000, None, 0), (9001, [], 0), (9002, [0.0] * 24, 0), (9003, [float("nan")] * 24, 0), (9004, [None] * 24, 0), (9020, None, 0)]
    table = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<double>, score int")
    found = {}
    for row in nearest_vectors(table, table.filter("vec_id % 20 = 0"), k=10).collect():
        assert abs(row.score - vectors[row.query_id] @ vectors[row.vec_id]) < 1e-9
        found.setdefault(row.query_id, {})[row["rank"]] = row.vec_id
    assert set(found) == set(range(0, 3000, 20))
    hits = 0
    for query, ranked in found.items():
        products = vectors @ vectors[query]
        products[query] = -np.inf
        hits += len(set(np.argsort(-products, kind="stable")[:10]) & set(ranked.values()))
        assert [ranked[at] for at in range(1, 11)] == sorted(ranked.values(), key=lambda at: (-products[at], at))
    assert hits / (10 * len(found)) >= 0.9


def test_search_with_few_or_no_vectors(spark):
    table = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.5, 0.5]), (2, [1.0, 2.0, 3.0])], "vec_id bigint, embedding array<float>")
    got = nearest_vectors(table, table).collect()
    assert {(row.query_id, row.vec_id) for row in got} == {(0, 1), (1, 0)}
    assert nearest_vectors(table.limit(0), table).count() == 0
