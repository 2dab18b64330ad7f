"""Line deduplication by pairwise alignment.

The first holder of a line, or of a run of lines, is the earliest document that has it. A later
document overlaps with the first holder of any run of enough words that it repeats, and with an
earlier document that was first to hold enough of its single lines. The two are aligned by patience diff:
the runs that both have are the anchors, those that stand only once in each text first, and the longest
sequence of anchors in the same order is an alignment. What it leaves over was moved or repeated, and is aligned
again. Aligned blocks are deleted from the later document. First holders keep their lines, so no text is lost
altogether.
"""

from __future__ import annotations

import hashlib
from array import array
from bisect import bisect_left
from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesmart.llm.rows import free_name, map_rows, text_of
from seriesmart.session import materialize

#: Blocks of fewer words are left: short lines recur by chance.
MIN_WORDS = 20


def _mark(data: bytes) -> int:
    return int.from_bytes(hashlib.blake2b(data, digest_size=8).digest(), "big", signed=True)


def shortest_runs(lines: list[int], words: list[int], min_words: int) -> list[tuple[int, int, int]]:
    """The shortest runs with ``min_words`` words from every line on and up to every line.

    Each is (start, end, mark). Any longer run is covered by those inside it.
    """
    data, out = array("q", lines).tobytes(), []
    start = total = 0
    for end, count in enumerate(words, 1):
        first, total = start, total + count
        while start < end and total >= min_words:
            total -= words[start]
            start += 1
        # Runs from first..start-1 on have enough words only now; the last of them is the shortest up to here.
        for at in range(max(0, min(first, start - 1)), start):
            out.append((at, end, lines[at] if end - at == 1 else _mark(data[8 * at:8 * end])))
    return out


def longest_ascent(places: list[int]) -> list[int]:
    """Indexes of the longest ascending subsequence, by patience sorting."""
    tops, at_top, below = [], [], []
    for at, place in enumerate(places):
        pile = bisect_left(tops, place)
        below.append(at_top[pile - 1] if pile else -1)
        tops[pile:pile + 1], at_top[pile:pile + 1] = [place], [at]
    out, at = [], at_top[-1] if at_top else -1
    while at >= 0:
        out.append(at)
        at = below[at]
    return out[::-1]


def align(known: dict[int, int], runs: list[tuple[int, int, int]], unique: set[int]) -> set[int]:
    """The lines of one text that are aligned with those of another.

    ``known`` has the place of each run there, and ``runs`` are those of this text. Runs in ``unique`` come first.
    """
    aligned: set[int] = set()
    for once in (True, False):
        anchors = [run for run in runs if run[2] in known and (run[2] in unique) == once]
        while anchors := [run for run in anchors if not aligned.issuperset(range(run[0], run[1]))]:
            for at in longest_ascent([known[mark] for _, _, mark in anchors]):
                aligned.update(range(*anchors[at][:2]))
    return aligned


def repeated_lines(earlier: list[int], later: list[int], words: list[int], min_words: int) -> list[int]:
    """Places in ``later`` of the blocks with at least ``min_words`` words that ``earlier`` has too.

    Aligns again without the lines found, until nothing is found, so that blocks that others tear
    apart count too.
    """
    counts = dict(zip(later, words))
    # A line that only the earlier text has matches nothing, so runs may end there.
    held = shortest_runs(earlier, [counts.get(line, min_words) for line in earlier], min_words)
    known = {mark: start for start, _, mark in reversed(held)}
    once = {mark for mark, count in Counter(mark for _, _, mark in held).items() if count == 1}
    open_places, out = list(range(len(later))), []
    while True:
        runs = shortest_runs([later[at] for at in open_places], [words[at] for at in open_places], min_words)
        own = Counter(mark for _, _, mark in runs)
        found = align(known, runs, {mark for mark in once if own[mark] == 1})
        if not found:
            return sorted(out)
        out += (open_places[at] for at in found)
        open_places = [place for at, place in enumerate(open_places) if at not in found]


def drop_repeated_lines(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = MIN_WORDS, count_col: str = "lines_deleted"
) -> DataFrame:
    """Delete from every text the blocks of lines that it repeats from earlier documents.

    Returns every input column and row, with the text column changed, plus the number of lines
    deleted in ``count_col`` (replaced if it is there already).
    Documents are ordered by id. Lines are equal if they are so without outer white space; blank
    lines never count and stay. Every block of consecutive lines with at least ``min_words`` words that
    any earlier document has goes, whichever documents were first to hold its lines. Rows with a null id, and null and
    empty texts, stay unchanged; rows that share an id are not compared with each other, and lose
    their lines by their own texts.
    """

    def split(columns):
        rows, ids, texts = columns
        places, marks, words, runs = [], [], [], []
        for text in texts:
            lines = [(at, line.strip()) for at, line in enumerate(text.split("\n"))]
            lines = [(at, line) for at, line in lines if line]
            places.append([at for at, _ in lines])
            marks.append([_mark(line.encode()) for _, line in lines])
            words.append([len(line.split()) for _, line in lines])
            found = shortest_runs(marks[-1], words[-1], min_words)
            runs.append(list({mark for start, end, mark in found if end - start > 1}))
        return [rows, ids, places, marks, words, runs]

    def compare(columns):
        rows, places, marks, words, earlier = columns
        found = [
            [at[i] for i in repeated_lines(before, lines, sizes, min_words)]
            for at, lines, sizes, before in zip(places, marks, words, earlier)
        ]
        return [rows, found]

    kind = docs.schema[id_col].dataType.simpleString()
    # Rows are told apart by their id and text, which any rerun finds again.
    row = F.xxhash64(F.col(id_col), F.col(text_col))
    texts = docs.filter(F.col(id_col).isNotNull()).select(row.alias("row"), F.col(id_col).alias("id"), text_of(text_col).alias("text"))
    lines = materialize(map_rows(
        texts, split, f"row bigint, id {kind}, places array<int>, marks array<bigint>, words array<int>, runs array<bigint>"
    ).filter(F.size("marks") > 0))
    # A run has enough words by itself.
    runs = F.transform("runs", lambda mark: F.struct(mark.alias("marks"), F.lit(min_words).alias("words")))
    each = lines.select("row", "id", F.explode(F.array_distinct(F.concat(F.arrays_zip("marks", "words"), runs))).alias("line")).select(
        "row", "id", F.col("line.marks").alias("mark"), F.col("line.words").alias("words")
    )
    # Stored first, so that the join can split a line that a large share of the documents has.
    shared = materialize(
        each.groupBy("mark").agg(F.min("id").alias("first"), F.max("id").alias("last")).filter("first < last")
    )
    pairs = (
        each.join(shared.select("mark", "first"), "mark").filter("first < id")
        .groupBy("row", "first").agg(F.sum("words").alias("words")).filter(F.col("words") >= min_words)
        .select("row", "first")
    )
    later = lines.select("row", "places", "marks", "words").dropDuplicates(["row"])
    earlier = lines.select(F.col("id").alias("first"), F.col("marks").alias("earlier"))
    found = map_rows(
        pairs.join(later, "row").join(earlier, "first").select("row", "places", "marks", "words", "earlier"),
        compare, "row bigint, deleted array<int>",
    ).filter(F.size("deleted") > 0)
    deleted = materialize(found.groupBy("row").agg(F.array_distinct(F.flatten(F.collect_list("deleted"))).alias("deleted")))
    key, gone = free_name(docs, "row"), free_name(docs, "deleted")
    old = F.split(F.col(text_col), "\n")
    new = F.array_join(F.filter(old, lambda line, at: ~F.array_contains(F.col(gone), at)), "\n")
    joined = docs.withColumn(key, row).join(
        deleted.select(F.col("row").alias(key), F.col("deleted").alias(gone)).hint("shuffle_hash"), key, "left"
    )
    return joined.select(
        *(F.when(F.col(gone).isNotNull(), new).otherwise(F.col(text_col)).alias(text_col) if name == text_col else F.col(f"`{name}`")
          for name in docs.columns if name != count_col),
        F.when(F.col(gone).isNull(), 0).otherwise(F.size(gone)).cast("long").alias(count_col),
    )
