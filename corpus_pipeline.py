"""From raw documents to token ids for training, in five stages.

``run`` applies the stages in order. Each takes the session, the documents its predecessor kept and
the folder of the raw tables; its result is written as Parquet and read again, so that a lost
executor never sets the pipeline back by more than one stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesmart.llm.line_dedup import drop_repeated_lines
from seriesmart.llm.near_dedup import near_duplicates
from seriesmart.llm.piece_encoding import encode_texts
from seriesmart.llm.queries import tokenizer_model, toxicity_model
from seriesmart.llm.rows import free_name, read_table
from seriesmart.llm.source_mixing import mix_sources
from seriesmart.llm.toxicity import score_toxicity
from seriesmart.session import scratch_path, store


def columns_of(docs: DataFrame) -> list[Column]:
    return [F.col(f"`{name}`") for name in docs.columns]


def numbered(docs: DataFrame, name: str) -> DataFrame:
    """The documents with a stored number for each row in column ``name``, which tells apart rows without an id
    and rows that share one."""
    return store(docs.withColumn(name, F.monotonically_increasing_id()), "numbered")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that the toxicity model does not reject."""
    score = free_name(docs, "toxicity")
    return score_toxicity(docs, toxicity_model(spark, sf_dir), score_col=score).filter(F.col(score) < 0.5).select(columns_of(docs))


def drop_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents without lines repeated from earlier ones; those left with no text at all go."""
    deleted = free_name(docs, "lines_deleted")
    left = drop_repeated_lines(docs, count_col=deleted).filter((F.col(deleted) == 0) | F.col("text").rlike(r"\S"))
    length = F.when(F.col(deleted) > 0, F.length("text")).otherwise(F.col("n_chars")).cast("long").alias("n_chars")
    return left.select(*(length if name == "n_chars" else F.col(f"`{name}`") for name in docs.columns))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies, the one with the smallest id if any has one.

    Rows without an id, and different texts that share one, stay. Of rows without words that share an id, one stays.
    """
    row = free_name(docs, "row")
    rows = numbered(docs, row)
    named = rows.select(F.col(row).alias("row"), F.col("doc_id").alias("id"))
    groups = near_duplicates(rows.select(F.col(row).alias("row"), "text"), id_col="row").join(named, "row")
    by_id = (F.col("n_shingles") == 0) & F.col("id").isNotNull()
    kept = groups.groupBy(F.when(by_id, F.col("id")).alias("same_id"), F.when(~by_id, F.col("component_id")).alias("group")).agg(
        F.min(F.struct(F.col("id").isNull().alias("unnamed"), "id", "row")).alias("first")
    ).select(F.col("first.row").alias(row))
    return rows.join(kept.hint("shuffle_hash"), row, "left_semi").select(columns_of(docs))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as often as the mix takes it. Rows without an id and rows that share one are taken by
    themselves; documents without words are never taken."""
    row = free_name(docs, "row")
    rows = numbered(docs, row)
    taken = mix_sources(rows.select(F.col(row).alias("row"), "text", "source"), id_col="row").filter("copies > 0")
    copies = free_name(docs, "copies")
    repeated = rows.join(taken.select(F.col("row").alias(row), F.col("copies").alias(copies)).hint("shuffle_hash"), row)
    return repeated.select(*columns_of(docs), F.explode(F.sequence(F.lit(1), copies)).alias(free_name(docs, "copy"))).select(columns_of(docs))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, with the byte span of every token."""
    return encode_texts(docs, tokenizer_model()).select("doc_id", "n_tokens", "ids", "spans")


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_lines),
    ("near dedup", keep_one_of_near_copies),
    ("source mixing", mix),
    ("piece encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
