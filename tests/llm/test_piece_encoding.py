"""Piece encoding against the sentencepiece library, with and without a compiled character map."""

from __future__ import annotations

import os
import struct

import numpy as np
import pytest
import sentencepiece

from seriesmart.llm.piece_encoding import PieceEncoder, encode_texts
from tests.llm.documents import ODD, documents


@pytest.fixture(scope="module")
def model() -> bytes:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def _double_array(entries: dict[bytes, int]) -> bytes:
    """Compile byte strings and their values to the trie layout of character maps."""
    units, taken, bases = {0: 0}, {0}, set()

    def place(node: int, keys: dict[bytes, int]) -> None:
        labels = sorted({key[0] if key else 0 for key in keys})
        base = next(b for b in range(1, 1 << 20) if b not in bases and all(b ^ label not in taken for label in labels))
        bases.add(base)
        taken.update(base ^ label for label in labels)
        units[node] |= (node ^ base) << 10 | (256 if 0 in labels else 0)
        for label in labels:
            if label == 0:
                units[base] = keys[b""] | 1 << 31
            else:
                units[base ^ label] = label
                place(base ^ label, {key[1:]: value for key, value in keys.items() if key[:1] == bytes([label])})

    place(0, entries)
    size = (max(units) // 256 + 2) * 256  # whole blocks
    return struct.pack(f"<{size}I", *(units.get(at, 0) for at in range(size)))


def _with_map(model: bytes, replacements: dict[str, str], trim: bool) -> bytes:
    """The model with another character map in its normaliser."""
    texts, entries = b"", {}
    for source, target in replacements.items():
        entries[source.encode()] = len(texts)
        texts += target.encode() + b"\0"
    trie = _double_array(entries)
    compiled = struct.pack("<I", len(trie)) + trie + texts

    def size(n: int) -> bytes:
        return bytes([n & 127 | 128, n >> 7 & 127 | 128, n >> 14])

    spec = b"\x12" + size(len(compiled)) + compiled + b"\x20" + bytes([trim])
    return model + b"\x1a" + size(len(spec)) + spec


def test_agrees_with_the_library(spark, model):
    library = sentencepiece.SentencePieceProcessor()
    library.load_from_serialized_proto(model)
    rows = encode_texts(documents(spark, ODD), model).collect()
    assert len(rows) == len(ODD)
    texts = dict(ODD)
    for row in rows:
        text = texts[row.doc_id] or ""
        ids = np.frombuffer(row.ids, "<u4").tolist()
        assert ids == library.encode(text, add_bos=True, add_eos=True) and row.n_tokens == len(ids)
        assert row.decoded == text
        spans = np.frombuffer(row.spans, "<i4").reshape(-1, 2)
        assert b"".join(text.encode()[a:b] for a, b in spans) == text.encode()


@pytest.mark.parametrize("trim", [False, True])
def test_longest_prefix_of_the_character_map(model, trim):
    mapped = _with_map(model, {"ﬁ": "fi", "é": "e", "é!": "E", "\t": " ", "Ⅷ": "VIII", "​": ""}, trim)
    library = sentencepiece.SentencePieceProcessor()
    library.load_from_serialized_proto(mapped)
    encoder = PieceEncoder(mapped)
    for text in ["ﬁnd  thé!\tcafé Ⅷ", " \t ", "", "​", "  a​b  ", "plain words here", "日本é"]:
        ids, spans = encoder.encode(text)
        assert ids.tolist() == library.encode(text, add_bos=True, add_eos=True), text
        assert (spans[:, 0] <= spans[:, 1]).all() and (np.diff(spans[:, 0]) >= 0).all()
    ids, spans = encoder.encode("ﬁx")
    raw = "ﬁx".encode()
    assert all(raw[a:b] in (b"", "ﬁ".encode(), b"x", raw) for a, b in spans)  # a ligature is never cut


def test_empty_table(spark, model):
    assert encode_texts(documents(spark, []), model).count() == 0
