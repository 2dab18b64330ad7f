"""Toxicity scores from class-conditional Kneser-Ney character models.

One interpolated Kneser-Ney model is trained on toxic texts and one on ordinary texts. Both back off
to the same model of the whole corpus, unlabelled texts included, so an expression that is too rare to
tell the classes apart says little about them. Character models also know the stems and prefixes of words they have never
seen. Most words of a toxic text are ordinary ones, so each word of the toxic model counts as a
mixture: an ordinary word, or with a small chance a toxic one. The model is trained again with every word of the
toxic texts counted by its chance of being a toxic one. A text's score compares the two log-likelihoods per word.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesmart.llm.rows import map_rows, text_of
from seriesmart.session import materialize

#: Characters in an n-gram, each folded to so many bits.
ORDER, BITS = 4, 10
DISCOUNT = 0.75
#: Chance of a toxic word in a toxic text.
TOXIC_WORDS = 0.01
#: How often the toxic words are weighed anew.
ROUNDS = 2
#: Ratios below this are all alike when they are turned into probabilities.
LEAST_RATIO = 1e-3
#: Labelled texts of each class that training uses at most.
MAX_TEXTS = 10_000
CHUNK = 1 << 20
BLANK = 32
#: Letters by code point, folded to the range; all else is blank.
CODES = np.array([code if chr(code).isalpha() else BLANK for code in range(1 << 16)], np.int64)
CODES = np.where(CODES < 1 << BITS, CODES, 512 + CODES % 511)


def ngrams(text: str) -> np.ndarray:
    """The n-gram that ends at each character, as one integer."""
    points = np.frombuffer((" " * (ORDER - 1) + text.lower()).encode("utf-32-le"), "<u4")
    codes = CODES[np.minimum(points, len(CODES) - 1)]
    count = len(codes) - ORDER + 1
    keys = codes[:count].copy()
    for at in range(1, ORDER):
        keys <<= BITS
        keys |= codes[at:at + count]
    return keys


@dataclass
class ToxicityModel:
    """Log-likelihood ratios of the n-grams counted, and those of all others by their context.

    ``keys`` and ``contexts`` ascend and end with one above all others, so that each search ends at a key.
    """

    keys: np.ndarray
    ratios: np.ndarray
    contexts: np.ndarray
    unseen: np.ndarray
    slope: float = 1.0
    offset: float = 0.0

    def _ratios(self, keys: np.ndarray) -> np.ndarray:
        places, above = np.searchsorted(self.keys, keys), np.searchsorted(self.contexts, keys >> BITS)
        other = np.where(self.contexts[above] == keys >> BITS, self.unseen[above], 0)
        return np.where(self.keys[places] == keys, self.ratios[places], other)

    def _words(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The n-grams of a text; the length of every word, with the blank behind it; and its toxic against
        ordinary log-likelihood."""
        keys = ngrams(text + " ")
        sums = np.cumsum(self._ratios(keys), dtype=np.float64)
        ends = np.flatnonzero(keys & ((1 << BITS) - 1) == BLANK)
        return keys, np.diff(ends, prepend=-1), np.diff(sums[ends], prepend=0.0)

    def weigh(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """The n-grams of a toxic text, each with the chance that its word is a toxic one."""
        keys, lengths, words = self._words(text)
        odds = TOXIC_WORDS * np.exp(np.minimum(words, 30))
        return keys, np.repeat(np.where(lengths > 1, odds / (odds + 1 - TOXIC_WORDS), 0), lengths)

    def ratio(self, text: str) -> float:
        """Log-likelihood of a toxic against an ordinary text, per word."""
        total, count = 0.0, 0
        for at in range(0, len(text), CHUNK):
            _, lengths, words = self._words(text[at:at + CHUNK])
            total += np.log1p(TOXIC_WORDS * np.expm1(np.minimum(words[lengths > 1], 20))).sum()
            count += np.count_nonzero(lengths > 1)
        return total / max(count, 1)

    def score(self, text: str) -> float:
        level = np.log(max(self.ratio(text), 0) + LEAST_RATIO)
        return float(1 / (1 + np.exp(-np.clip(self.slope * level + self.offset, -500, 500))))


def sample_labels(labels: DataFrame, id_col: str, label_col: str, most: int = MAX_TEXTS) -> DataFrame:
    """At most ``most`` rows of each class, chosen by a hash of the id, with the rows each one stands for."""
    known = labels.filter(F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")
    ).filter(F.col("label").isin(0, 1)).distinct()
    counts = dict(known.groupBy("label").count().collect())
    one, other = (
        known.filter(F.col("label") == label).orderBy(F.xxhash64("id"), "id").limit(most).withColumn(
            "weight", F.lit(max(1.0, counts.get(label, 0) / most))
        ) for label in (0, 1)
    )
    return one.union(other)


def count_ngrams(columns: list[list]) -> list:
    """Occurrences of the n-grams of some texts, given with their labels: key, toxic, plain and total.

    So many characters are counted together that a long text, or many short ones, need little memory.
    """
    out = [[], [], [], []]

    def flush(label: int | None, parts: list[np.ndarray]) -> None:
        keys, counts = np.unique(np.concatenate(parts), return_counts=True)
        for values, value in zip(out, (keys, counts * (label == 1), counts * (label == 0), counts)):
            values.append(value)

    for label in (1, 0, None):
        parts, size = [], 0
        for text in (text for text, own in zip(*columns) if own == label):
            for at in range(0, len(text), CHUNK):
                parts.append(ngrams(text[at:at + CHUNK]))
                size += len(parts[-1])
                if size >= CHUNK:
                    flush(label, parts)
                    parts, size = [], 0
        if parts:
            flush(label, parts)
    return [np.concatenate(values) if values else [] for values in out]


def log_ratios(counts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(key, ratio) of the n-grams of labelled texts, and (key, ratio) of the contexts that these follow, for all
    other n-grams, from the occurrences of all n-grams.

    An n-gram that a class has not seen gets what the class sets aside for its context, shared out by the
    model of the whole corpus. That share is the same for both classes, so only the context matters then.
    """
    classes = ("toxic", "plain", "total")
    counts = counts.select(
        "*", F.shiftright("key", BITS).alias("context"), F.col("key").bitwiseAND((1 << (ORDER - 1) * BITS) - 1).alias("low")
    )
    contexts = counts.groupBy("context").agg(
        *(F.sum(name).alias(f"{name}_all") for name in classes),
        *(F.sum(F.least(name, F.lit(DISCOUNT))).alias(f"{name}_aside") for name in classes),
    )
    # Shorter n-grams count by how many different characters precede them.
    shorter = counts.groupBy("low").agg(F.count("*").alias("before")).withColumn("low_context", F.shiftright("low", BITS))
    totals = shorter.groupBy("low_context").agg(F.sum("before").alias("before_all"), F.count("*").alias("before_kinds"))
    continued = (F.col("before") - DISCOUNT + DISCOUNT * F.col("before_kinds") / (1 << BITS)) / F.col("before_all")

    def aside(name: str):
        return F.coalesce(F.try_divide(f"{name}_aside", f"{name}_all"), F.lit(1.0))

    def likelihood(name: str, backoff):
        return F.coalesce(F.try_divide(F.greatest(F.col(name) - DISCOUNT, F.lit(0.0)), f"{name}_all"), F.lit(0.0)) + aside(name) * backoff

    found = (
        counts.filter("labelled").join(contexts, "context").join(shorter, "low").join(totals, "low_context")
        .withColumn("shared", likelihood("total", continued))
        .select("key", F.log(likelihood("toxic", F.col("shared")) / likelihood("plain", F.col("shared"))).alias("ratio"))
    )
    unseen = contexts.filter("toxic_all + plain_all > 0").select(F.col("context").alias("key"), F.log(aside("toxic") / aside("plain")).alias("ratio"))
    return found, unseen


def _fitted(counts: DataFrame) -> ToxicityModel:
    """The model of some counts. Its size is that of the texts of the sample, whose number is limited."""
    parts = []
    for table in log_ratios(counts):
        kept = table.select("key", F.col("ratio").cast("float").alias("ratio")).toArrow().sort_by("key")
        parts += np.append(kept["key"].to_numpy(), np.int64(1 << ORDER * BITS)), np.append(kept["ratio"].to_numpy(), np.float32(0))
    return ToxicityModel(*parts)


def train(docs: DataFrame, sample: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> ToxicityModel:
    """Train on the labels that ``sample`` (see ``sample_labels``) has for texts of ``docs``.

    The shared counts cover every text of ``docs``. A fifth of the sample is kept from the counts of the
    classes and sets the slope and offset that turn ratios into probabilities. Null texts count as
    empty. Without labelled rows of both classes, every text scores 0.
    """
    tuning = F.pmod(F.xxhash64("id", F.lit(1)), F.lit(5)) == 0
    texts = docs.select(F.col(id_col).alias("id"), text_of(text_col).alias("text"))
    labelled = texts.join(F.broadcast(sample), "id", "left")  # bounded by the sample's limit
    counts = materialize(
        map_rows(
            labelled.select("text", F.when(~tuning, F.col("label"))), count_ngrams,
            "key bigint, toxic bigint, plain bigint, total bigint",
        ).groupBy("key").agg(*(F.sum(name).alias(name) for name in ("toxic", "plain", "total")))
        .withColumn("labelled", F.col("toxic") + F.col("plain") > 0)
    )
    known = materialize(labelled.filter(F.col("label").isNotNull()).select("text", "label", "weight", tuning.alias("tuning")))
    model = _fitted(counts)

    def weigh(columns):
        keys, weights = [np.zeros(0, np.int64)], [np.zeros(0)]
        for text in columns[0]:
            for at in range(0, len(text), CHUNK):
                found, chances = model.weigh(text[at:at + CHUNK])
                kinds, places = np.unique(found, return_inverse=True)
                keys.append(kinds)
                weights.append(np.bincount(places, chances))
        return [np.concatenate(keys), np.concatenate(weights)]

    for _ in range(ROUNDS):
        toxic = map_rows(known.filter("label = 1 AND NOT tuning").select("text"), weigh, "key bigint, toxic double")
        toxic = toxic.groupBy("key").agg(F.sum("toxic").alias("toxic"))
        weighed = counts.drop("toxic").join(toxic, "key", "left").withColumn("toxic", F.coalesce("toxic", F.lit(0.0)))
        model = _fitted(materialize(weighed))

    def rate(columns):
        return [[model.ratio(text) for text in columns[0]], *columns[1:]]

    tuned = map_rows(known.filter("tuning").select("text", "label", "weight"), rate, "ratio double, label int, weight double").toArrow()
    levels = np.log(np.maximum(tuned["ratio"].to_numpy(), 0) + LEAST_RATIO)
    model.slope, model.offset = fit_logistic(levels, *(tuned[name].to_numpy() for name in ("label", "weight")))
    return model


def fit_logistic(ratios: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the weighted logistic regression of the labels on the ratios."""
    if len(set(labels.tolist())) < 2:
        return 0.0, -500.0
    scale = ratios.std() or 1.0
    inputs = np.stack([ratios / scale, np.ones(len(ratios))], axis=1)
    found = np.zeros(2)
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(inputs @ found, -30, 30)))
        slope = inputs.T @ (weights * (labels - chance)) - 1e-3 * found
        curve = (inputs * (weights * chance * (1 - chance))[:, None]).T @ inputs + 1e-3 * np.eye(2)
        step = np.linalg.solve(curve, slope)
        found += step * min(1.0, 5 / max(np.abs(step).max(), 1e-12))
    return float(found[0] / scale), float(found[1])


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text", score_col: str = "toxicity") -> DataFrame:
    """Add the probability that each text is toxic, from its text alone; all rows and columns stay.

    A null text scores like an empty one. An existing column of that name is replaced.
    """

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return texts.map(model.score).astype(float)

    return docs.withColumn(score_col, score(text_of(text_col)))
