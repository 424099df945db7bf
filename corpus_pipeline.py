"""Prepare a document corpus for language-model training, stage by stage.

``run`` applies the stages to the documents of a data folder. Every stage reads
what the one before it has written, and all but the last return documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fareflow.llm import bpe, jaccard_join, mixing, quality_rules, repeated_passages
from fareflow.llm.common import discard, stored
from fareflow.llm.queries import encoded_documents


def row_key() -> Column:
    """Tells rows apart that share an id or have none: by the file that a row was read from, and its place there."""
    return F.xxhash64("_metadata.file_path", "_metadata.row_index")


def reject_by_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules or come from a source that fails as a whole."""
    return quality_rules.judge_documents(docs).where("kept").select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-equal ones.

    Texts are near-equal if they share four fifths of their five-word shingles.
    Every row is judged by itself, so of a row that repeats as a whole one is kept.
    """
    keyed = docs.withColumn("_row", row_key())
    groups = jaccard_join.similar_groups(keyed, "_row", width=5, percent=80).select(F.col("doc_id").alias("_row"), "component_id")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", F.xxhash64("text"), "_row").alias("place")
    members = stored(groups.join(keyed.select("_row", order), "_row"), "members")
    firsts = members.groupBy("component_id").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    firsts = stored(firsts.select("component_id", F.col("first._row").alias("first")), "firsts")
    others = members.join(firsts, "component_id").where("_row <> first").select("_row")
    return keyed.join(others, "_row", "left_anti").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages that an earlier document has too."""
    left = repeated_passages.remove_repeats(docs.withColumn("_row", row_key()), row_col="_row")
    return left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take each source's share of words, in the order of the mixing schedule."""
    mixed = mixing.mixed_documents(docs.withColumn("_row", row_key()), row_col="_row")
    return mixed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode the texts: doc_id, n_tokens, and digests of the ids and of the decoded text."""
    return encoded_documents(docs, bpe.read_tokenizer())


STAGES = [
    ("quality rules", reject_by_quality),
    ("near copies", drop_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("source mix", mix_sources),
    ("token ids", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    finished: list[DataFrame] = []
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
        discard(*finished)
        finished = [docs]
    return STAGES[-1][1](spark, docs, data_dir)
