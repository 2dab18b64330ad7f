"""Line-first cleaning: bad lines go, and documents that lose too much text go with them.

Every line is judged by itself: for its punctuation, as navigation, and as boilerplate. Lines that fail
are removed, so that a good page keeps its prose and loses its menu. A document is rejected if
little is left of it, if it is too short, or if much of it is repeated word for word. All rules are
SQL expressions over one row, so texts are never shuffled.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seriesmart.llm.rows import text_of

WHITE_SPACE = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
#: Words in the windows whose repetition counts.
WINDOW = 8
#: Documents need so many words, and at most this percentage of them in repeated windows.
MIN_WORDS, MOST_REPEATED = 20, 30
#: Share of its characters that a document may lose with its failing lines.
MOST_LOST = 0.3

#: Lines fail with one pile of marks or symbols, such as !! or ***, for every so many characters.
PILED_MARKS, PILE_CHARS = r"[!?#*$%&]{2,}|\.{4,}", 50
#: Separators that stand alone between the entries of menus and breadcrumbs.
SEPARATORS, SEPARATOR_CHARS = r"\s[|•·»›>/–—~-]+(?=\s|$)", 30
#: Lines shorter than this must end like a sentence or a part of one.
SHORT_LINE, SENTENCE_END = 20, r"""[.!?:;,…。！？)"'”’»\]]\s*$"""
#: Phrases of page furniture, which count in lines of at most so many characters.
BOILERPLATE, BOILERPLATE_CHARS = (
    r"(?i)\b(all rights reserved|cookies?|javascript|privacy policy|terms of (use|service)|log ?in|sign ?(in|up)|"
    r"subscribe|newsletter|read more|click here|skip to (main )?content|share (this|on)|lorem ipsum)\b"
), 90


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once for all its uses."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def line_fault(line: Column) -> Column:
    """Why a line fails: ``punctuation``, ``navigation`` or ``boilerplate``; null if it passes.

    Blank lines pass. A line that mostly consists of capitals or of digits and symbols fails for its
    punctuation too, as no sentence looks like that.
    """
    length = F.length(line)

    def often(pattern: str, chars: int) -> Column:
        return F.regexp_count(line, F.lit(pattern)) * chars >= length

    return (
        F.when(~line.rlike(WORD), F.lit(None).cast("string"))
        .when(often(SEPARATORS, SEPARATOR_CHARS), "navigation")
        .when((length <= BOILERPLATE_CHARS) & line.rlike(BOILERPLATE), "boilerplate")
        .when(
            ((length < SHORT_LINE) & ~line.rlike(SENTENCE_END)) | ~line.rlike(r"\p{L}") | often(PILED_MARKS, PILE_CHARS)
            | often(r"\p{Lu}", 2), "punctuation")
    )


def repeated_words(words: Column, window: int = WINDOW) -> Column:
    """Words in windows of so many words (a power of two) that occur at least twice in the text.

    Windows are compared by 64-bit hashes and sorted only if two of them agree.
    """
    def covered(places: Column) -> Column:
        # A window adds as many words as it has before the next one starts.
        added = F.transform(places, lambda at, i: F.least(F.lit(window), F.coalesce(F.get(places, i + 1) - at, F.lit(window))))
        return F.aggregate(added, F.lit(0), lambda total, more: total + more)

    def places(hashes: Column) -> Column:
        def again(ranked: Column) -> Column:
            def hash_at(i: Column) -> Column:
                return F.get(ranked, i)["hash"]

            return F.filter(ranked, lambda one, i: one["hash"].eqNullSafe(hash_at(i - 1)) | one["hash"].eqNullSafe(hash_at(i + 1)))

        ranked = F.sort_array(F.transform(hashes, lambda one, i: F.struct(one.alias("hash"), i.alias("at"))))
        return F.sort_array(_with(ranked, again)["at"])

    def count(hashes: Column) -> Column:
        distinct = F.size(F.array_distinct(hashes)) == F.size(hashes)
        return F.when(distinct, F.lit(0)).otherwise(_with(places(hashes), covered))

    # The hash of a window combines those of its halves.
    hashes, length = words, 1
    while length < window:
        half = length
        hashes = _with(hashes, lambda some: F.transform(some, lambda one, i: F.xxhash64(one, F.get(some, i + half))))
        length *= 2
    whole = F.slice(hashes, 1, F.size(words) - window + 1)
    return F.when(F.size(words) <= window, F.lit(0)).otherwise(_with(whole, count))


def clean_lines(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = MIN_WORDS,
    most_repeated: int = MOST_REPEATED, most_lost: float = MOST_LOST,
) -> DataFrame:
    """Remove the lines that fail a rule, and judge what is left of every document.

    Returns one row per input row: the id column; ``n_words``, ``word_chars`` (characters in words),
    ``n_symbols``, ``n_dup_lines`` (lines with a word that equal an earlier one) and
    ``n_repeat_words`` of the whole text; ``base_failed``, for fewer than ``min_words`` words or
    more than ``most_repeated`` percent of them repeated; ``faults``, the rule that each removed line
    failed; ``lost``, the share of characters removed; ``kept``; and ``text``, the lines left. Rejected
    documents keep their row. Null, empty and blank texts have no words and fail; repeated rows are
    judged one by one.
    """
    text = F.col("text")
    lines = F.split(text, "\n", -1)
    worded = F.filter(lines, lambda line: line.rlike(WORD))
    counted = docs.select(F.col(id_col).alias("id"), text_of(text_col).alias("text")).select(
        "id", "text", F.array_remove(F.split("text", WHITE_SPACE), "").alias("words"),
        F.transform(lines, lambda line: F.struct(line.alias("line"), line_fault(line).alias("fault"))).alias("lines"),
    ).select(
        "id", F.size("words").cast("long").alias("n_words"),
        F.length(F.translate(text, " \t\n\x0b\x0c\r", "")).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit(f"[{SYMBOLS}]")).cast("long").alias("n_symbols"),
        _with(worded, lambda some: F.size(some) - F.size(F.array_distinct(some))).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("words")).cast("long").alias("n_repeat_words"), F.length("text").alias("length"),
        F.transform(F.filter("lines", lambda one: one["fault"].isNotNull()), lambda one: one["fault"]).alias("faults"),
        F.array_join(F.transform(F.filter("lines", lambda one: one["fault"].isNull()), lambda one: one["line"]), "\n").alias("text"),
    )
    failed = (F.col("n_words") < min_words) | (F.col("n_repeat_words") * 100 > F.col("n_words") * most_repeated)
    lost = F.when(F.col("length") > 0, 1 - F.length("text") / F.col("length")).otherwise(0.0)
    return counted.select(
        F.col("id").alias(id_col), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), "faults", lost.alias("lost"), (~failed & (lost <= most_lost)).alias("kept"), "text",
    )
