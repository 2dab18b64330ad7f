"""Small made-up documents, odd rows included."""

from __future__ import annotations

import random

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, id bigint, row string, label int, mark string"


def words(seed: int, count: int, vocabulary: int = 400) -> list[str]:
    """Random words made up for the tests."""
    rng = random.Random(seed)
    return ["".join(random.Random(rng.randrange(vocabulary)).choices("abcdeilnorst", k=6)) for _ in range(count)]


def documents(spark, texts, sources=None):
    """A table of the given texts, or (id, text) pairs, with further columns whose names could clash."""
    rows = [one if isinstance(one, tuple) else (number, one) for number, one in enumerate(texts)]
    return spark.createDataFrame([
        (key, text, None, sources[at] if sources else f"s{at % 3}", None, 7, None, None, "x") for at, (key, text) in enumerate(rows)
    ], SCHEMA)


#: A null, an empty and a blank text, a repeated row, a null id, and a text far longer than the others.
ODD = [
    (100, None), (101, ""), (102, " \n\t "), (103, "a short text"), (103, "a short text"), (None, "a short text"),
    (104, " ".join(words(1, 60_000, 5000))), (105, "日本語 テキスト é ñ ß 😀"),
]
