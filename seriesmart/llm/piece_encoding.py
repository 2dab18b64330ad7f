"""SentencePiece encoding that keeps, for every piece, its byte span in the original text.

The model's compiled character map is a double-array trie of byte strings. Normalising a text
replaces, from left to right, the longest prefix found in the trie, and records for every
normalised byte the source bytes it came from. The pieces tile the normalised text, so their
lengths project them back to spans of the original.
"""

from __future__ import annotations

import re
import struct

import numpy as np
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesmart.llm.rows import map_rows, text_of

SPACE_MARK = "▁".encode()


def _fields(message: bytes):
    """(number, value) of each field of a protocol-buffer message."""
    at = 0

    def varint() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = message[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(message):
        key = varint()
        if key & 7 == 0:
            yield key >> 3, varint()
            continue
        size = {1: 8, 5: 4}.get(key & 7)
        if size is None:
            size = varint()
        yield key >> 3, message[at:at + size]
        at += size


class CharacterMap:
    """The compiled character map: byte strings and their replacements, found by longest prefix."""

    def __init__(self, compiled: bytes):
        size = struct.unpack("<I", compiled[:4])[0] if compiled else 0
        self.units = np.frombuffer(compiled[4:4 + size], "<u4").tolist()
        self.replacements = compiled[4 + size:]
        heads = [bytes([b]) for b in range(1, 256) if self._child(self._base(0), b) is not None] if size else []
        self.heads = re.compile(b"[" + b"".join(map(re.escape, heads)) + b"]") if heads else None

    def _base(self, node: int) -> int:
        unit = self.units[node]
        return node ^ ((unit >> 10) << ((unit & 512) >> 6))

    def _child(self, base: int, label: int) -> int | None:
        node = base ^ label
        return node if node < len(self.units) and self.units[node] & 0x800000FF == label else None

    def longest(self, text: bytes, start: int) -> tuple[int, bytes] | None:
        """End and replacement of the longest mapped prefix of ``text[start:]``."""
        found, base = None, self._base(0)
        for at in range(start, len(text)):
            node = self._child(base, text[at])
            if node is None:
                break
            base = self._base(node)
            if self.units[node] & 256:
                found = at + 1, self.units[base] & 0x7FFFFFFF
        if found is None:
            return None
        end, value = found
        return end, self.replacements[value:self.replacements.index(b"\0", value)]

    def apply(self, text: bytes) -> tuple[bytes, np.ndarray, np.ndarray]:
        """The mapped text, and for each of its bytes where its source begins and ends."""
        if self.heads is None:
            begins = np.arange(len(text), dtype=np.int32)
            return text, begins, begins + 1
        parts, begins, ends, done = [], [], [], 0
        for match in self.heads.finditer(text):
            start = match.start()
            hit = self.longest(text, start) if start >= done else None
            if hit is None:
                continue
            end, replacement = hit
            kept = np.arange(done, start, dtype=np.int32)
            parts += [text[done:start], replacement]
            begins += [kept, np.full(len(replacement), start, np.int32)]
            ends += [kept + 1, np.full(len(replacement), end, np.int32)]
            done = end
        kept = np.arange(done, len(text), dtype=np.int32)
        return b"".join([*parts, text[done:]]), np.concatenate([*begins, kept]), np.concatenate([*ends, kept + 1])


class PieceEncoder:
    """Encodes texts to piece ids, as the library does, together with the pieces' byte spans."""

    def __init__(self, model: bytes):
        spec = dict(_fields(dict(_fields(model)).get(3, b"")))
        self.map = CharacterMap(spec.get(2, b""))
        self.prefix, self.trim, self.escape = (bool(spec.get(n, 1)) for n in (3, 4, 5))
        # The same model without any normalisation of its own: later fields override earlier ones.
        plain = b"\x12\x00\x18\x00\x20\x00\x28\x00"
        self.segmenter = sentencepiece.SentencePieceProcessor()
        self.segmenter.load_from_serialized_proto(model + b"\x1a" + bytes([len(plain)]) + plain)
        self.decoder = sentencepiece.SentencePieceProcessor()
        self.decoder.load_from_serialized_proto(model)
        size = self.segmenter.get_piece_size()
        self.lengths = np.array(
            [1 if self.segmenter.is_byte(i) else len(self.segmenter.id_to_piece(i).encode()) for i in range(size)]
        )

    def normalise(self, text: bytes) -> tuple[bytes, np.ndarray, np.ndarray]:
        """The text that is cut into pieces, with the source bytes of each of its bytes."""
        source_bytes = len(text)
        text, begins, ends = self.map.apply(text)
        blank = np.frombuffer(text, np.uint8) == 32
        if self.trim and len(text):
            keep = ~(blank & np.concatenate([[True], blank[:-1]]))
            if keep.any() and blank[last := int(np.flatnonzero(keep)[-1])]:
                keep[last] = False
            text = np.frombuffer(text, np.uint8)[keep].tobytes()
            begins, ends, blank = begins[keep], ends[keep], blank[keep]
        if not text and (self.trim or not source_bytes):
            return b"", begins, ends
        mark = SPACE_MARK if self.escape else b" "
        if self.escape:
            widths = np.where(blank, len(mark), 1)
            text, begins, ends = text.replace(b" ", mark), np.repeat(begins, widths), np.repeat(ends, widths)
        if self.prefix:
            none = np.full(len(mark), begins[0] if len(begins) else 0, np.int32)
            text, begins, ends = mark + text, np.concatenate([none, begins]), np.concatenate([none, ends])
        return text, begins, ends

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids with the begin and end ids around them, and one (start, end) byte span for each."""
        raw = text.encode()
        normal, begins, ends = self.normalise(raw)
        normal = normal.decode()
        ids = np.asarray(self.segmenter.encode_as_numpy(normal), np.int64)
        lengths = self.lengths[ids]
        if (ids == self.segmenter.unk_id()).any():  # its length is that of the characters it stands for
            surfaces = self.segmenter.encode_as_pieces(normal)
            unknown = np.flatnonzero(ids == self.segmenter.unk_id())
            lengths[unknown] = [len(surfaces[i].encode()) for i in unknown]
        after = np.cumsum(lengths)
        spans = np.zeros((len(ids) + 2, 2), np.int32)
        spans[1:-1, 0], spans[1:-1, 1] = begins[after - lengths], ends[after - 1]
        spans[-1] = len(raw)
        return np.concatenate([[self.segmenter.bos_id()], ids, [self.segmenter.eos_id()]]), spans

    def decode(self, ids: np.ndarray) -> str:
        return self.decoder.decode(ids.tolist())


def encode_texts(docs: DataFrame, model: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every text and decode it again: one row per input row, in any order.

    Returns the id column, ``n_tokens``, ``ids`` (packed little-endian unsigned 32-bit integers),
    ``spans`` (packed pairs of little-endian 32-bit byte offsets into the UTF-8 text, one pair per
    id) and ``decoded``. ``model`` is the content of a SentencePiece model file; it travels with
    the tasks. A null text gives the begin and end ids alone, like an empty one; repeated rows and
    null ids are kept as they are.
    """
    encoders: list[PieceEncoder] = []

    def run(columns):
        if not encoders:
            encoders.append(PieceEncoder(model))
        out = [[], [], [], [], []]
        for key, text in zip(*columns):
            ids, spans = encoders[0].encode(text)
            row = key, len(ids), ids.astype("<u4").tobytes(), spans.astype("<i4").tobytes(), encoders[0].decode(ids)
            for values, value in zip(out, row):
                values.append(value)
        return out

    kind = docs.schema[id_col].dataType.simpleString()
    return map_rows(
        docs.select(F.col(id_col), text_of(text_col)), run,
        f"`{id_col}` {kind}, n_tokens bigint, ids binary, spans binary, decoded string",
    )
