"""The corpus pipeline from end to end on the smallest tables."""

from __future__ import annotations

from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.documents import ODD, documents, words


def test_stages_hand_documents_on(spark, tiny_dir):
    docs = spark.read.parquet(f"{tiny_dir}/documents.parquet")
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, tiny_dir)
        assert docs.columns == columns, name
    assert corpus_pipeline.run(spark, tiny_dir).count() == docs.count() > 0


@pytest.mark.parametrize("rows", [[], ODD, [*ODD, *ODD, (1, " ".join(words(5, 90))), (2, " ".join(words(5, 90)) + " end")]])
def test_stages_take_odd_rows(spark, tiny_dir, rows):
    """Every stage gets all the rows, with nulls, empty texts, repeated rows and further columns."""
    docs, left = documents(spark, rows), {}
    for name, stage in corpus_pipeline.STAGES:
        out = stage(spark, docs, tiny_dir)
        left[name] = sorted(row.doc_id for row in out.select("doc_id").collect() if row.doc_id is not None)
        assert name == "piece encoding" or out.columns == docs.columns, name
    named = sorted(key for key, _ in rows if key is not None)
    assert left["line dedup"] == left["piece encoding"] == named
    assert left["near dedup"] == sorted(set(named) - {2})
    assert set(left["source mixing"]) <= set(named) - {100, 101, 102}


def test_near_dedup_keeps_different_texts_without_own_ids(spark, tiny_dir):
    one, two, three, four = (" ".join(words(at, 60)) for at in range(70, 74))
    rows = [(None, one), (None, two), (7, three), (7, four), (8, one), (9, three)]
    out = corpus_pipeline.keep_one_of_near_copies(spark, documents(spark, rows), tiny_dir)
    assert {(row.doc_id, row.text) for row in out.collect()} == {(8, one), (None, two), (7, three), (7, four)} and out.count() == 4


def test_mix_takes_rows_without_own_ids(spark, tiny_dir):
    """Two sources with equal weights of text: rows without an id, or with a shared one, count like all others."""
    rows = [(None if at % 3 else 7, " ".join(words(at, 30))) for at in range(90)]
    docs = documents(spark, rows, ["a" if at % 2 else "b" for at in range(90)])
    out = corpus_pipeline.mix(spark, docs, tiny_dir).collect()
    taken = Counter(row.source for row in out)
    assert sum(taken.values()) == 90 and abs(taken["a"] - 90 * 5 / 7) <= 1 and {row.doc_id for row in out} == {None, 7}
    assert max(Counter(row.text for row in out).values()) <= 3
