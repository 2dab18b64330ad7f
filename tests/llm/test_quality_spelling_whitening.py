"""Line-first cleaning and spelling variants against brute force, and whitening against numpy."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from seriesmart.llm.queries import quality_verdicts, whitened_embeddings
from seriesmart.llm.quality_rules import clean_lines
from seriesmart.llm.rows import read_table
from seriesmart.llm.spelling import group_variants
from seriesmart.llm.whitening import eigen_components, whiten
from tests.llm.documents import ODD, documents, words


def plain_measures(text: str | None) -> tuple:
    text = text or ""
    found = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = defaultdict(list)
    for at in range(len(found) - 7):
        windows[tuple(found[at:at + 8])].append(at)
    repeated = {at + i for places in windows.values() if len(places) > 1 for at in places for i in range(8)}
    failed = len(found) < 20 or 100 * len(repeated) > 30 * len(found)
    return (len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated), failed)


def check_measures(rows, texts) -> None:
    for row in rows:
        measures = (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words, row.base_failed)
        assert measures == plain_measures(texts[row.doc_id]), row.doc_id
        assert not (row.base_failed and row.kept)


def test_quality_measures_match_brute_force(spark, tiny_dir):
    docs = read_table(spark, tiny_dir, "documents")
    rows = quality_verdicts(spark, tiny_dir).collect()
    assert len(rows) == docs.count()
    check_measures(rows, {row.doc_id: row.text for row in docs.collect()})


def test_quality_of_made_up_repeats(spark):
    rng = random.Random(2)
    texts = [" ".join(rng.choices("ab", k=rng.randrange(30))) for _ in range(200)]
    texts += ["x " * 40, "a b c d e f g h " * 2, "\n".join(["one line\r", "one line\r", " ", " ", "one line"]), "#|<\x1c& \x85 a"]
    check_measures(clean_lines(documents(spark, texts)).collect(), dict(enumerate(texts)))
    odd = clean_lines(documents(spark, ODD)).collect()
    check_measures(odd, dict(ODD))
    assert len(odd) == len(ODD) and clean_lines(documents(spark, [])).count() == 0


def test_bad_lines_go_before_documents_do(spark):
    prose = "\n".join(" ".join(words(at, 14)).capitalize() + "." for at in range(6))
    menu, notice, shout = "Home | News | About us | Contact", "Please accept all cookies to go on.", "BUY NOW!!! BEST PRICE EVER!!! CALL!!!"
    texts = [prose, f"{menu}\n{prose}\n{notice}", "\n".join([menu] * 3 + [shout] * 9 + [prose[:80]]), f"{prose}\n\n{shout}"]
    rows = {row.doc_id: row for row in clean_lines(documents(spark, texts)).collect()}
    assert [rows[at].text for at in (0, 1, 3)] == [prose, prose, prose + "\n"]
    assert [rows[at].kept for at in range(4)] == [True, True, False, True]
    assert rows[1].faults == ["navigation", "boilerplate"] and rows[3].faults == ["punctuation"] and rows[0].lost == 0


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(a) + 1 == len(b) and any(b[:at] + b[at + 1:] == a for at in range(len(b)))


def test_spelling_variants_match_brute_force(spark):
    """Words of few letters, made up, so that most have neighbours; with umlauts, ties and chains of forms."""
    rng = random.Random(5)
    texts = []
    for word, count in [("abcdefgh", 1200), ("abcdefg", 100), ("abcdeff", 100), ("abcdexg", 9), ("Äbcdefgh", 3), ("äbcdefgh", 4)]:
        texts += [f"{word} {word.capitalize()},{word}"] * (count // 3) + [word] * (count % 3)
    texts += [" ".join("".join(rng.choices("aabé", k=rng.randrange(6, 10))) for _ in range(rng.randrange(60))) for _ in range(80)]
    texts += [None, "", "short words only"]
    counts = Counter()
    for text in texts:
        lower = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
        counts.update(run for run in re.findall("[A-Za-zÀ-ÿ]+", lower) if len(run) >= 7)
    counts = {word: n for word, n in counts.items() if n >= 2}
    near = {word: [other for other in counts if one_edit(word, other)] for word in counts}
    forms = {}
    for word, others in near.items():
        best = min(others, key=lambda other: (-counts[other], other), default=None)
        forms[word] = best if best and counts[best] >= 10 * counts[word] else None
    expected = set()
    for word, form in forms.items():
        root = word
        while forms[root]:
            root = forms[root]
        expected.add((word, counts[word], len(near[word]), form, counts.get(form), root))
    got = group_variants(documents(spark, texts)).select("word", "n", "n_near", "form", "form_n", "root").collect()
    assert len(got) == len(expected) > 100 and set(map(tuple, got)) == expected
    assert next(row for row in got if row.word == "abcdexg").root == "abcdefgh"
    assert group_variants(documents(spark, [])).count() == 0 and group_variants(documents(spark, ODD)).count() == 0


@pytest.mark.parametrize("values", [[5.0], [3, 3, 3], [4, 4, 1, 0], [1e6, 1, 1e-3, 0, 0], [2 ** -at for at in range(20)], list(range(40))])
def test_spectral_splitting_finds_all_components(values):
    basis = np.linalg.qr(np.random.default_rng(1).standard_normal((len(values), len(values))))[0]
    matrix = basis * np.array(values, float) @ basis.T
    matrix = (matrix + matrix.T) / 2
    found, axes = eigen_components(matrix)
    scale = max(values)
    assert np.allclose(found, sorted(values, reverse=True), rtol=0, atol=1e-13 * scale)
    assert np.abs(axes.T @ axes - np.eye(len(values))).max() < 1e-13
    assert np.abs(matrix @ axes - axes * found).max() < 1e-13 * scale * len(values)


def test_whitening_matches_numpy(spark):
    rng = np.random.default_rng(3)
    vectors = (rng.standard_normal((500, 12)) * np.linspace(0.2, 3, 12)) @ np.linalg.qr(rng.standard_normal((12, 12)))[0]
    rows = [(at, vector.tolist(), 0) for at, vector in enumerate(vectors)]
    copies = [(1000 + at, vectors[7].tolist(), 0) for at in range(400)]
    odd = [(2000, None, 0), (2001, [], 0), (2002, [float("nan")] * 12, 0), (2003, [None] * 12, 0), (2004, [math.inf] * 12, 0), (2005, [1.0], 0), (None, vectors[0].tolist(), 0)]
    table = spark.createDataFrame(rows + copies + odd, "vec_id bigint, embedding array<double>, n int")
    got = whiten(table, components=5).collect()
    assert len(got) == 901
    x = np.floor(vectors * 64).astype(int) + 1_000_000
    distinct = np.unique(x, axis=0)
    n, sums = len(distinct), distinct.sum(axis=0)
    values, axes = np.linalg.eigh(np.cov(distinct.T, bias=True))
    values, axes = values[::-1][:5], axes[:, ::-1][:, :5]
    white = (x - sums / n) @ axes / np.sqrt(values)
    by_id = {row.vec_id: row for row in got}
    signs = np.sign(np.array(by_id[0].whitened) * white[0])
    for at in range(500):
        assert by_id[at].n == n and by_id[at].deviation == sum((n * int(v) - int(s)) ** 2 for v, s in zip(x[at], sums))
        assert np.allclose(np.array(by_id[at].whitened) * signs, white[at], atol=1e-8)
    assert by_id[1000].whitened == by_id[7].whitened and by_id[0].identity_error < 1e-10
    assert np.allclose(by_id[0].explained, values / np.trace(np.cov(distinct.T, bias=True)), rtol=1e-10)


def test_whitening_of_few_vectors(spark):
    schema = "vec_id bigint, embedding array<float>"
    assert whiten(spark.createDataFrame([], schema)).count() == 0
    same = whiten(spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], schema)).collect()
    assert [(row.n, row.deviation, row.whitened, row.explained) for row in same] == [(1, 0, [], [])] * 2
    far = whiten(spark.createDataFrame([(1, [1e30, 2.0]), (2, [-1e30, 2.0]), (3, [0.0, 5.0])], schema)).collect()
    assert len(far) == 3 and len(far[0].whitened) >= 1 and far[0].deviation > 10 ** 27


def test_whitened_embeddings_have_sixteen_components(spark, tiny_dir):
    rows = whitened_embeddings(spark, tiny_dir).collect()
    assert len(rows) == 16 * read_table(spark, tiny_dir, "embeddings").count()
    assert {row.component for row in rows} == set(range(1, 17)) and rows[0].identity_error < 1e-9
