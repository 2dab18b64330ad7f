"""The queries over whole tables, each against a plain-Python version."""

from __future__ import annotations

import hashlib
import re
import zlib
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from seriesmart.llm import queries
from seriesmart.llm.secret_scan import candidates
from tests.llm.test_dedup import plain_components, plain_copies

LICENSE_PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
SECRET_NAMES = ("password", "passwd", "secret", "token", "api_key", "apikey")
DIGITS, LOWER = "0123456789", "abcdefghijklmnopqrstuvwxyz"
SECRET_VALUE = DIGITS + LOWER + LOWER.upper() + "+/_.=-"


def read_texts(folder: str) -> dict[int, str]:
    table = pq.read_table(f"{folder}/documents.parquet", columns=["doc_id", "text"]).to_pydict()
    return {key: text or "" for key, text in zip(table["doc_id"], table["text"])}


@pytest.fixture(scope="module")
def texts(tiny_dir) -> dict[int, str]:
    return read_texts(tiny_dir)


def sha256(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def lower(text: str) -> str:
    """With A to Z alone in lower case."""
    return text.encode().lower().decode()


def test_piece_digests(spark, tiny_dir, texts):
    library = sentencepiece.SentencePieceProcessor(model_proto=queries.tokenizer_model())
    rows = queries.piece_digests(spark, tiny_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    for row in rows:
        ids = library.encode(texts[row.doc_id], add_bos=True, add_eos=True)
        wanted = (len(ids), sha256(np.array(ids, "<u4").tobytes()), sha256(library.decode(ids).encode()))
        assert (row.n_tokens, row.ids_sha256, row.decoded_sha256) == wanted, row.doc_id


def test_license_labels(spark, tiny_dir, texts):
    rows = queries.license_labels(spark, tiny_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    for row in rows:
        found = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(texts[row.doc_id]))
        places = [
            (at, label) for phrase, label in LICENSE_PHRASES.items() for at in range(len(found))
            if found[at:at + len(phrase.split())] == phrase.split()
        ]
        starts, labels = [at for at, _ in places], sorted({label for _, label in places})
        wanted = (len(found), len(places), min(starts, default=None), max(starts, default=None), ",".join(labels))
        assert (row.n_words, row.n_base, row.first_word, row.last_word, row.base_labels) == wanted, row.doc_id
        named = row.labels.split(",") if row.labels else []
        assert named == sorted(set(named)) and set(labels) <= set(named) and 0 <= row.score <= 1


def run_end(text: str, at: int, allowed: str) -> int:
    while at < len(text) and text[at] in allowed:
        at += 1
    return at


def assigned(text: str, at: int) -> tuple[int, int]:
    """End and value length of an assignment to a secret's name that starts here; zeros without one."""
    for name in SECRET_NAMES:
        if lower(text[at:at + len(name)]) != name:
            continue
        end = at + len(name)
        end = run_end(text, end + (text[end:end + 1] in ("'", '"')), " ")
        if text[end:end + 1] in (":", "="):
            end = run_end(text, end + 1, " ")
            end += text[end:end + 1] in ("'", '"')
            stop = run_end(text, end, SECRET_VALUE)
            if stop > end:
                return stop, stop - end
    return 0, 0


def plain_secrets(text: str) -> list[tuple[int, int, int, str]]:
    """(start, order of the kind, end, kind) of every secret, found letter by letter."""
    found, initials = [], {name[0] for name in SECRET_NAMES} | {name[0].upper() for name in SECRET_NAMES}
    at = 0
    while at < len(text):
        end, length = assigned(text, at) if text[at] in initials else (0, 0)
        if length >= 6:
            found.append((at, 0, end, "assign"))
        at = end or at + 1
    at = text.find("AKIA")
    while at >= 0:
        end = run_end(text, at, DIGITS + LOWER.upper())
        if end - at >= 20:
            found.append((at, 1, end, "access"))
        at = text.find("AKIA", end)
    at = 0
    while at < len(text):
        end = run_end(text, at, DIGITS + "abcdef")
        if end - at >= 24:
            found.append((at, 2, end, "hex"))
        at = end + 1
    return sorted(found)


#: Pieces that made-up secrets and near misses are put together from.
PIECES = ["password", "Token", "api_key", "apikey", "secret", "AKIA", "A1B2C3D4E5F6G7H8", "0f" * 6, ":", "=", " ", "'", '"', "ab", "é", "."]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from(PIECES), max_size=14).map("".join))
def test_secrets_match_a_search_letter_by_letter(text):
    found = [(start, end, kind) for kind, start, end, _ in candidates(text) if kind != "loose"]
    assert found == [(start, end, kind) for start, _, end, kind in plain_secrets(text)]


def test_secret_spans(spark, small_dir):
    texts, total = read_texts(small_dir), 0
    rows = queries.secret_spans(spark, small_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    for row in rows:
        found = plain_secrets(texts[row.doc_id])
        counts = tuple(sum(kind == one[3] for one in found) for kind in ("assign", "access", "hex"))
        spans = [f"{kind}:{start}:{end}" for start, _, end, kind in found]
        assert (row.n_assign, row.n_access, row.n_hex) == counts, row.doc_id
        assert row.base_sha256 == sha256(",".join(spans).encode()) and set(spans) <= {*row.spans.split(",")}
        total += len(found)
    assert total


def test_exact_and_near_copies(spark, tiny_dir, texts):
    exact, near = plain_copies(texts.items()), plain_components(texts.items(), 4, 80)
    for row in queries.exact_copies(spark, tiny_dir).collect():
        assert (row.keep_id, row.group_size) == exact.pop(row.doc_id)
        assert row.text_sha256 == sha256(re.sub(r"[\x20\x09-\x0D]", "", texts[row.doc_id]).encode())
    for row in queries.near_copies(spark, tiny_dir).collect():
        assert (row.component_id, row.n_shingles) == near.pop(row.doc_id)
    assert not exact and not near


def test_nearest_embeddings(spark, tiny_dir):
    table = pq.read_table(f"{tiny_dir}/embeddings.parquet", columns=["vec_id", "embedding"]).to_pydict()
    vectors = {
        key: np.array(vector, float) for key, vector in zip(table["vec_id"], table["embedding"])
        if vector and None not in vector and np.isfinite(vector).all() and any(vector)
    }
    found = defaultdict(list)
    for row in sorted(queries.nearest_embeddings(spark, tiny_dir).collect(), key=lambda row: row["rank"]):
        assert abs(row.score - vectors[row.query_id] @ vectors[row.vec_id]) < 1e-12
        found[row.query_id].append(row.vec_id)
    hits = total = 0
    for query in [key for key in vectors if key % 20 == 0]:
        wanted = sorted(vectors.keys() - {query}, key=lambda key: (-(vectors[query] @ vectors[key]), key))[:20]
        assert len(found[query]) == len(wanted)
        hits, total = hits + len({*wanted} & {*found[query]}), total + len(wanted)
    assert hits >= 0.9 * total > 0


def test_toxicity_holds_out_a_fifth(spark, tiny_dir, texts):
    rows = queries.toxicity_scores(spark, tiny_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    for row in rows:
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        assert 0 <= row.score <= 1 and row.predicted == int(row.score >= 0.5)


def test_source_mix(spark, tiny_dir, texts):
    rows = queries.source_mix(spark, tiny_dir).collect()
    sources = pq.read_table(f"{tiny_dir}/documents.parquet", columns=["doc_id", "source"]).to_pydict()
    source_of, by_source = dict(zip(sources["doc_id"], sources["source"])), defaultdict(list)
    for row in rows:
        assert row.size == len(re.findall(r"[^\x20\x09-\x0D]+", texts[row.doc_id])) and row.taken <= 3 * row.size
        by_source[source_of[row.doc_id]].append(row)
    for group in by_source.values():
        assert {row.source_size for row in group} == {sum(row.size for row in group)}
        assert abs(sum(row.taken for row in group) - group[0].target) <= max(row.size for row in group)
    assert sum(group[0].target for group in by_source.values()) == pytest.approx(sum(row.size for row in rows))
