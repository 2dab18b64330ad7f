"""License scan: exact phrases, and a set-similarity join of text blocks with license templates.

A block of text matches a template if it holds a given share of the template's distinct words. The
words of all templates are put in one order, from the rarest in the corpus to the most frequent.
Since a match may miss only a few words, it must hold one of the template's first words in this
order; hardly any other text does. Blocks that pass this prefix filter are checked by length, then by
the words still missing after the prefix, and last on the whole set. Templates are few and ride
along as literals, so texts are never shuffled.
"""

from __future__ import annotations

import math
import re
import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seriesmart.llm.rows import text_of

SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

#: Phrases that name a license, and its label.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Notices in common use, by label.
TEMPLATES = [
    ("mit", "Released under the MIT License."),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files, to deal in the Software without restriction"),
    ("apache", "Licensed under the Apache License, Version 2.0"),
    ("gpl", "This work is licensed under the GNU General Public License, version 3."),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
            "Public License as published by the Free Software Foundation"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
            "that the following conditions are met"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0."),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0."),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
]
#: Share of a template's distinct words that a block must hold.
CONTAINMENT = 0.9


def words_of(text: Column) -> Column:
    """The words of a text, A-Z lower-cased: runs of a-z, 0-9 and non-ASCII characters."""
    lower = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.array_remove(F.split(lower, SEPARATORS), "")


def _template_words(text: str) -> list[str]:
    return [word for word in re.split(SEPARATORS, text.lower()) if word]


def _literals(words: list[str]) -> Column:
    return F.array(*map(F.lit, words))


def _places(words: Column, phrase: str, label: str) -> Column:
    """Where the phrase's words stand consecutively."""
    wanted = phrase.split()
    present = F.lit(True)
    for word in wanted:
        present = present & F.array_contains(words, word)

    def starts(at: Column) -> Column:
        match = F.get(words, at) == wanted[0]
        for offset, word in enumerate(wanted[1:], 1):
            match = match & F.coalesce(F.get(words, at + offset) == word, F.lit(False))
        return match

    found = F.filter(F.sequence(F.lit(0), F.size(words) - 1), starts)
    kind = "array<struct<label:string,start:int>>"
    return F.when(present, F.transform(found, lambda at: F.struct(F.lit(label).alias("label"), at.alias("start")))).otherwise(
        F.array().cast(kind)
    )


def _blocks(words: Column, rare: Column, label: str, text: str, order: dict[str, tuple], containment: float) -> Column:
    """The blocks that hold enough of one template, each as (label, start, containment)."""
    length = len(_template_words(text))
    tokens = sorted(set(_template_words(text)), key=order.__getitem__)
    need = math.ceil(containment * len(tokens) - 1e-9)
    prefix, rest = tokens[:len(tokens) - need + 1], tokens[len(tokens) - need + 1:]

    def overlap(block: Column, some: list[str]) -> Column:
        return F.size(F.array_intersect(_literals(some), block)) if some else F.lit(0)

    def share(start: Column) -> Column:
        # Blocks are twice as long as the template, to leave room for words put into it.
        block = F.slice(words, start + 1, 2 * length)
        early = overlap(block, prefix)
        enough = (F.size(block) >= need) & (early > 0) & (early + len(rest) >= need)
        return F.when(enough, (early + overlap(block, rest)) / len(tokens)).otherwise(0.0)

    # A block that starts with another word holds no more of the template than the one at its next template word.
    starts = F.filter(F.sequence(F.lit(0), F.size(words) - 1), lambda at: F.array_contains(_literals(tokens), F.get(words, at)))
    blocks = F.transform(
        starts,
        lambda start: F.struct(F.lit(label).alias("label"), start.alias("start"), share(start).alias("containment")),
    )
    return F.when(
        F.arrays_overlap(rare, _literals(prefix)), F.filter(blocks, lambda block: block.containment >= need / len(tokens) - 1e-9)
    ).otherwise(F.array().cast("array<struct<label:string,start:int,containment:double>>"))


def scan_licenses(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", phrases: dict[str, str] | None = None,
    templates: list[tuple[str, str]] | None = None, containment: float = CONTAINMENT,
) -> DataFrame:
    """Find license phrases and every text block that holds enough of a license template.

    Returns one row per input row: the id column, ``n_words``, ``phrases`` (an array of label and
    start) and ``blocks`` (an array of label, start and containment); starts count words from 0. Blocks
    are twice as long as their template and start at each of its words, so those of one notice overlap.
    Null and empty texts have no words and no finds; repeated rows and null ids are kept as they are.
    """
    phrases = PHRASES if phrases is None else phrases
    templates = TEMPLATES if templates is None else templates
    worded = docs.select(F.col(id_col), words_of(text_of(text_col)).alias("words"))
    vocabulary = sorted({word for _, text in templates for word in _template_words(text)})
    counts = {
        row["word"]: row["count"]  # one row per template word at most
        for row in worded.select(F.explode("words").alias("word")).filter(F.col("word").isin(vocabulary))
        .groupBy("word").count().collect()
    }
    order = {word: (counts.get(word, 0), word) for word in vocabulary}
    first = sorted({
        word for _, text in templates
        for tokens in [sorted(set(_template_words(text)), key=order.__getitem__)]
        for word in tokens[:len(tokens) - math.ceil(containment * len(tokens) - 1e-9) + 1]
    })
    words = F.col("words")
    return worded.withColumn("rare", F.array_intersect(_literals(first), words)).select(
        F.col(id_col), F.size(words).cast("long").alias("n_words"),
        F.concat(*(_places(words, phrase, label) for phrase, label in phrases.items())).alias("phrases"),
        F.concat(*(_blocks(words, F.col("rare"), label, text, order, containment) for label, text in templates)).alias("blocks"),
    )
