"""The operators applied to the whole tables of a folder, each with its production settings.

Every function takes the session and a folder that holds ``<table>.parquet`` files.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesmart.llm.exact_dedup import group_copies
from seriesmart.llm.license_scan import scan_licenses
from seriesmart.llm.line_dedup import drop_repeated_lines
from seriesmart.llm.near_dedup import near_duplicates
from seriesmart.llm.piece_encoding import encode_texts
from seriesmart.llm.pseudonyms import pseudonymise
from seriesmart.llm.quality_rules import clean_lines
from seriesmart.llm.rows import read_table
from seriesmart.llm.secret_scan import KINDS, scan_secrets
from seriesmart.llm.source_mixing import mix_sources
from seriesmart.llm.toxicity import ToxicityModel, sample_labels, score_toxicity, train
from seriesmart.llm.vector_search import nearest_vectors
from seriesmart.llm.whitening import whiten

TOKENIZER = "piece_bpe_32k.model"
#: Names the environment variable with the secret key of the pseudonyms; without it, a fixed key is
#: used, which links equal values but can be recomputed by anyone.
KEY_VARIABLE = "SERIESMART_PSEUDONYM_KEY"


def tokenizer_model(path: str | None = None) -> bytes:
    """The content of a SentencePiece model file, by default the one in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER), "rb") as file:
        return file.read()


def piece_digests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Encode and decode every document: token count and digests of the ids and the decoded text."""
    encoded = encode_texts(read_table(spark, base_dir, "documents"), tokenizer_model())
    return encoded.select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"), F.sha2("spans", 256).alias("spans_sha256"),
    )


def license_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """License phrases and notices of every document."""
    found = scan_licenses(read_table(spark, base_dir, "documents"))
    starts, named = F.col("phrases.start"), F.col("phrases.label")

    def joined(labels):
        return F.array_join(F.array_sort(F.array_distinct(labels)), ",")

    return found.select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"),
        F.array_min(starts).cast("long").alias("first_word"), F.array_max(starts).cast("long").alias("last_word"),
        joined(named).alias("base_labels"), joined(F.concat(named, F.col("blocks.label"))).alias("labels"),
        F.when(F.size("phrases") > 0, 1.0).otherwise(F.coalesce(F.array_max("blocks.containment"), F.lit(0.0))).alias("score"),
    )


def pseudonymised_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with its personal numbers, dates and addresses replaced by pseudonyms."""
    key = os.environ.get(KEY_VARIABLE, "seriesmart pseudonyms").encode()
    return pseudonymise(read_table(spark, base_dir, "documents"), key)


def exact_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every document, the copy that stays of all texts equal to its own apart from white space."""
    return group_copies(read_table(spark, base_dir, "documents"))


def secret_spans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets of every document, and how many of them look live."""
    found = scan_secrets(read_table(spark, base_dir, "documents"))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x.kind, x.start, x.end)), ",")

    def count(kind):
        return F.size(F.filter("findings", lambda x: x.kind == kind)).cast("long")

    return found.select(
        "doc_id", *(count(kind).alias(f"n_{kind}") for kind in KINDS[:3]),
        F.sha2(listed(F.filter("findings", lambda x: x.kind != KINDS[3])), 256).alias("base_sha256"),
        listed(F.col("findings")).alias("spans"), F.size(F.filter("findings", lambda x: x.live)).cast("long").alias("n_live"),
    )


def near_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their four-word shingles."""
    return near_duplicates(read_table(spark, base_dir, "documents"), words=4)


def nearest_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    vectors = read_table(spark, base_dir, "embeddings")
    return nearest_vectors(vectors, vectors.filter(F.col("vec_id") % 20 == 0))


def documents_without_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document without the blocks of lines that an earlier document has."""
    return drop_repeated_lines(read_table(spark, base_dir, "documents"))


def _held_out(column: str):
    return F.crc32(F.col(column).cast("string").cast("binary")) % 5 == 0


def toxicity_model(spark: SparkSession, base_dir: str) -> ToxicityModel:
    """A model trained on the labelled documents that are not held out."""
    sample = sample_labels(read_table(spark, base_dir, "labels").filter(~_held_out("doc_id")), "doc_id", "toxic")
    return train(read_table(spark, base_dir, "documents"), sample)


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of the labels is held out of the training."""
    scored = score_toxicity(read_table(spark, base_dir, "documents").select("doc_id", "text"), toxicity_model(spark, base_dir))
    return scored.select(
        "doc_id", _held_out("doc_id").alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"),
    )


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of every document go into a mix of all sources by target weights."""
    mixed = mix_sources(read_table(spark, base_dir, "documents"))
    return mixed.select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies",
    )


def quality_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality measures of every document, and whether it is kept once its bad lines are removed."""
    cleaned = clean_lines(read_table(spark, base_dir, "documents"))
    return cleaned.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        F.size("faults").cast("long").alias("lines_removed"), "lost",
    )


def whitened_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The leading whitened components of every embedding, one row for each."""
    white = whiten(read_table(spark, base_dir, "embeddings"))
    return white.select(
        "vec_id", "n", F.col("deviation").cast("long").alias("deviation"), "identity_error",
        F.posexplode(F.arrays_zip("whitened", "explained")).alias("place", "of"),
    ).select(
        "vec_id", (F.col("place") + 1).cast("int").alias("component"), "n", "deviation", "of.whitened", "of.explained",
        "identity_error",
    )
