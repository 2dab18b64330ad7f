"""Exact, near and line deduplication against brute force."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from itertools import combinations

from hypothesis import given, settings
from hypothesis import strategies as st

from seriesmart.llm import near_dedup
from seriesmart.llm.exact_dedup import Fingerprint, group_copies
from seriesmart.llm.line_dedup import drop_repeated_lines, longest_ascent
from seriesmart.llm.near_dedup import near_duplicates
from tests.llm.documents import ODD, documents, words

HASH = Fingerprint(chunk_bytes=64)


@settings(max_examples=50, deadline=None)
@given(st.binary(max_size=300), st.integers(0, 300))
def test_fingerprints_combine(data, cut):
    left, right = data[:cut][:64], data[cut:][:64]
    whole = HASH.join(HASH.of_chunk(left), HASH.of_chunk(right), len(right))
    assert whole == HASH.join(HASH.join((0, 0), HASH.of_chunk(left), len(left)), HASH.of_chunk(right), len(right))
    assert HASH.of(data) == Fingerprint(chunk_bytes=512).of(data)


def plain_copies(rows):
    groups = defaultdict(list)
    for key, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((-len(text or ""), key))
    return {key: (min(group)[1], len(group)) for group in groups.values() for _, key in group}


def test_exact_copies(spark):
    long = " ".join(words(9, 30_000))
    rows = [(1, "a b"), (2, "ab "), (3, "ab"), (4, "abc"), (5, None), (6, ""), (7, "\t"), (8, long), (9, long + "\n"), (10, long + "x")]
    for settings_ in (None, {"primes": (3, 5), "bases": (2, 2)}):  # tiny primes make different texts collide
        got = group_copies(documents(spark, rows), fingerprint=settings_).collect()
        assert {row.doc_id: (row.keep_id, row.group_size) for row in got} == plain_copies(rows)
        assert all(row.kept == (row.keep_id == row.doc_id) for row in got)
    assert group_copies(documents(spark, ODD)).count() == len(ODD) and group_copies(documents(spark, [])).count() == 0


def plain_components(rows, size, percent):
    sets = {}
    for key, text in rows:
        tokens = re.findall(r"[^\x20\x09-\x0D]+", (text or "").encode().lower().decode())
        sets[key] = {tuple(tokens[at:at + size]) for at in range(max(1, len(tokens) - size + 1))} if tokens else set()
    parent = {key: key for key in sets}

    def find(key):
        while parent[key] != key:
            key = parent[key]
        return key

    for a in sets:
        for b in sets:
            if a < b and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) and sets[a]:
                one, other = sorted((find(a), find(b)))
                parent[other] = one
    return {key: (find(key), len(sets[key])) for key in sets}


def _edited(seed, base, changes):
    rng, out = random.Random(seed), list(base)
    for _ in range(changes):
        out[rng.randrange(len(out))] = f"new{rng.randrange(10**6)}"
    return " ".join(out)


def test_near_copies_match_brute_force(spark, monkeypatch):
    base, other = words(1, 200, 10**6), words(2, 150, 10**6)
    rows = [(at, _edited(at, base, at % 9)) for at in range(60)] + [(at, _edited(at, other, at % 7)) for at in range(60, 90)]
    rows += [(200, None), (201, ""), (202, " "), (203, "Two words"), (204, "two  WORDS"), (205, " ".join(words(3, 50_000, 10**6)))]
    for limit, block in (("BLOCK_SHINGLES", near_dedup.BLOCK_SHINGLES), ("BLOCK_DOCUMENTS", 7), ("BLOCK_SHINGLES", 1500)):
        monkeypatch.setattr(near_dedup, limit, block)  # small blocks split the groups over several tasks
        got = near_duplicates(documents(spark, rows)).collect()
        assert {row.doc_id: (row.component_id, row.n_shingles) for row in got} == plain_components(rows, 5, 80)
        assert all(row.kept == (row.component_id == row.doc_id) for row in got)


def test_near_copies_of_odd_rows(spark):
    got = near_duplicates(documents(spark, ODD)).collect()
    assert len(got) == len(ODD) and all(row.component_id == 103 for row in got if row.doc_id in (None, 103))
    assert near_duplicates(documents(spark, [])).count() == 0


def test_repeated_blocks_of_lines_go(spark):
    passage = [" ".join(words(at, 15)) for at in (1, 2, 3)]
    own = [" ".join(words(at, 12)) for at in range(10, 20)]
    short = "a short line"
    rows = {
        1: "\n".join([short, *passage, own[0]]),
        2: "\n".join([own[1], *passage, short, own[2]]),  # loses the passage and the short line that follows nothing
        3: "\n".join([short, own[3]]),
        4: "\n".join([passage[2], own[4], passage[0], passage[1], "", passage[0], passage[1]]),  # moved and repeated
        5: "\n".join([short, *passage, own[0]]),
        6: None, 7: "",
    }
    got = {row.doc_id: row for row in drop_repeated_lines(documents(spark, list(rows.items()))).collect()}
    assert got[1].text == rows[1] and got[3].text == rows[3]
    assert got[2].text == "\n".join([own[1], short, own[2]]) and got[2].lines_deleted == 3
    assert got[4].text == "\n".join([passage[2], own[4], ""])
    assert got[5].text == "" and got[5].lines_deleted == 5
    assert got[6].text is None and got[7].text == "" and got[7].lines_deleted == 0


def test_blocks_go_whoever_held_their_lines_first(spark):
    lines = [" ".join(words(at, 8)) for at in range(30, 36)]
    long = " ".join(words(40, 25))
    rows = {
        1: "\n".join([lines[0], "one"]),
        2: "\n".join([lines[1], "two"]),
        3: "\n".join([lines[0], lines[1], lines[2], "three"]),
        4: "\n".join(["four", lines[0], lines[1], lines[2]]),  # each line was first in another document
        5: "\n".join([long, lines[3], lines[4]]),
        6: "\n".join([lines[3], lines[4], long]),  # the short lines are in order, the long one is not
        7: "\n".join([lines[2], lines[1], lines[0]]),  # no block, only single short lines
    }
    got = {row.doc_id: row.text for row in drop_repeated_lines(documents(spark, list(rows.items()))).collect()}
    assert got == rows | {4: "four", 6: "\n".join([lines[3], lines[4]])}


def test_no_block_of_an_earlier_document_stays(spark):
    rng, size = random.Random(6), 12
    lines = [" ".join(words(at, rng.randrange(1, 9))) for at in range(60, 100)]
    rows, runs, repeated = [], set(), {}
    for key in range(80):
        text = [rng.choice(lines) for _ in range(6)]
        if key:
            old = rng.choice(rows)[1].split("\n")
            start = rng.randrange(len(old))
            text += old[start:start + 4]
        spans = [(a, b) for a in range(len(text)) for b in range(a + 1, len(text) + 1) if len(" ".join(text[a:b]).split()) >= size]
        repeated[key] = {at for a, b in spans if tuple(text[a:b]) in runs for at in range(a, b)}
        runs |= {tuple(text[a:b]) for a, b in spans}
        rows.append((key, "\n".join(text)))
    got = {row.doc_id: row for row in drop_repeated_lines(documents(spark, rows), min_words=size).collect()}
    assert sum(map(len, repeated.values())) > 100
    for key, text in rows:
        own = Counter(line for at, line in enumerate(text.split("\n")) if at not in repeated[key])
        assert Counter(got[key].text.split("\n") if got[key].text else []) <= own, key


def test_only_planted_passages_go(spark):
    """Passages of earlier documents, whole and in another order, go; short quotations and all else stay."""
    rng, texts, expected = random.Random(9), [], []
    for key in range(60):
        own = [" ".join(words(1000 * key + at, rng.randrange(3, 12), 10 ** 6)) for at in range(rng.randrange(8, 20))]
        text, left = list(own), list(own)
        for _ in range(rng.randrange(3) if key >= 10 else 0):
            source = rng.choice(texts[:10])
            start = rng.randrange(len(source) - 6)
            passage, place = source[start:start + 6], rng.randrange(len(own))
            if len(" ".join(passage).split()) >= 20 and own[place] in text:
                text[text.index(own[place]):text.index(own[place])] = passage
        quoted = next((line for line in texts[0] if len(line.split()) < 12), None) if key else None
        for some in (text, left):
            some += [quoted] if quoted else []
        texts.append(own)
        expected.append((key, "\n".join(text), "\n".join(left)))
    got = {row.doc_id: row.text for row in drop_repeated_lines(documents(spark, [one[:2] for one in expected])).collect()}
    assert sum(text != left for _, text, left in expected) > 20
    for key, _, left in expected:
        assert got[key] == left, key


def test_alignment_takes_the_longest_common_order():
    for seed in range(50):
        places = random.Random(seed).sample(range(100), 9)
        found = longest_ascent(places)
        longest = max(size for size in range(10) for some in combinations(places, size) if list(some) == sorted(some))
        assert len(found) == longest and [places[at] for at in found] == sorted(places[at] for at in found) and found == sorted(found)


def test_line_dedup_of_odd_rows(spark):
    out = drop_repeated_lines(documents(spark, ODD))
    assert {(row.doc_id, row.text) for row in out.collect()} == set(ODD) and out.count() == len(ODD)
    assert drop_repeated_lines(documents(spark, [])).count() == 0
