"""Whole-table jobs over a data folder: each takes (spark, data_dir) and returns a DataFrame.

They run the operators with production parameters and reduce their results to
one row per document, page or query. Tokenizer files are read from the folder
that TOKENIZER_DIR names.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fareflow.llm import arc, bpe, centroids, classifier, html_text, jaccard_join, lexical_search, mixing, nearest, packed_tokens, personal_data, quality_rules, repeated_passages
from fareflow.session import new_work_dir
from fareflow.sources.tables import read_table

ACCEPT_SCORE = 0.7


def archived_pages(archives: DataFrame) -> DataFrame:
    """Convert ARC files of pages to WARC, read the WARC files back, and report each page's record.

    ``archives`` holds the files as the ``binaryFile`` source reads them. Each
    response names its page in an ``X-Page-Id`` HTTP header. Returns page_id,
    payload_bytes, payload_digest (hex SHA-1), record_type, and refers_to: for a
    revisit the page whose record holds the payload.
    """
    spark = archives.sparkSession
    page = F.regexp_extract(F.col("http_head").cast("string"), r"(?m)^X-Page-Id: (-?\d+)", 1).try_cast("long")
    path = new_work_dir(spark, "warc")
    arc.write_warc(arc.from_arc(archives).withColumn("page_id", page), path, "page_id")
    records = arc.read_warc(spark.read.format("binaryFile").load(path)).withColumn("page_id", page)
    full = records.where("warc_type = 'response'").select(F.col("record_id").alias("refers_to_id"), F.col("page_id").alias("refers_to"))
    return records.join(full, "refers_to_id", "left").select("page_id", "payload_bytes", "payload_digest", F.col("warc_type").alias("record_type"), "refers_to")


def run_document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule measurements of every document, and whether it is kept given those of its source."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "source")
    judged = quality_rules.judge_documents(docs, keep_text=False)
    return judged.select("doc_id", *quality_rules.METRICS, "kept", "host_failure_rate")


def _digests(batches: Iterator[pa.RecordBatch], spec: str) -> Iterator[pa.RecordBatch]:
    table = bpe.token_bytes(spec)
    written = [str(i) for i in range(len(table))]
    for batch in bpe.encode_batches(batches, spec):
        counts, ids_digest, text_digest = [], [], []
        for row in batch.column("ids"):
            ids = row.values.to_numpy().tolist()
            counts.append(len(ids))
            ids_digest.append(hashlib.sha256(",".join(map(written.__getitem__, ids)).encode()).hexdigest())
            text_digest.append(hashlib.sha256(bpe.decode_ids(ids, table).encode()).hexdigest())
        yield pa.record_batch([batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(ids_digest), pa.array(text_digest)], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])


def encoded_documents(docs: DataFrame, spec: str) -> DataFrame:
    """Encode every text and decode it again: doc_id, n_tokens, and SHA-256 digests of the ids and of the decoded text."""
    sent = docs.sparkSession.sparkContext.broadcast(spec)
    return docs.select("doc_id", "text").mapInArrow(lambda batches: _digests(batches, sent.value), "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def run_encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of all documents, encoded and decoded."""
    return encoded_documents(read_table(spark, data_dir, "documents"), bpe.read_tokenizer())


def run_nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    return nearest.nearest(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def run_text_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document by a classifier trained on three quarters of the labelled ones."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    labels = read_table(spark, data_dir, "labels").where(~held_out & F.col("quality").isin(0, 1)).select("doc_id", "quality")
    # Only the labelled documents that training takes are joined with their texts.
    chosen = labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(classifier.MOST_LABELLED)
    model = classifier.train_on(docs.join(F.broadcast(chosen), "doc_id"))
    scored = classifier.score_texts(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= ACCEPT_SCORE).cast("int").alias("predicted"))


def run_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of fifty words or more that stand in several documents."""
    return repeated_passages.repeated_passages(read_table(spark, data_dir, "documents"))


def _checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in packed_tokens.document_ids(batches):
        ids = [row.values.to_numpy() for row in batch.column("ids")]
        sums = [zlib.crc32(np.ascontiguousarray(x, "<u4")) for x in ids]
        yield pa.record_batch([batch.column("doc_id"), batch.column("start"), pa.array([len(x) for x in ids], pa.int64()), pa.array(sums, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])


def run_packed_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents' ids bit-packed, read the files back, and report each document's place and checksum."""
    path = new_work_dir(spark, "packed-tokens")
    packed_tokens.write_packed(read_table(spark, data_dir, "documents"), path, bpe.read_tokenizer())
    blocks = packed_tokens.read_packed(spark.read.parquet(path))
    return blocks.mapInArrow(_checksums, "doc_id long, start long, n_tokens long, ids_crc32 long")


def run_similar_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the group of near-equal documents that it belongs to."""
    return jaccard_join.similar_groups(read_table(spark, data_dir, "documents"))


def run_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    pages = read_table(spark, data_dir, "pages")
    found = html_text.main_text(pages, html_text.train_on(pages), keep=["url"])
    return found.select("page_id", "url", "text", "n_chars")


def run_source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of the sources by weight takes."""
    return mixing.mix(read_table(spark, data_dir, "documents"))[0]


def run_centroid_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight clusters of all vectors, with the exact spread of each."""
    return centroids.centroid_clusters(read_table(spark, data_dir, "embeddings"))


def run_lexical_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty documents that match each benchmark item best."""
    return lexical_search.search(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def run_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every document: how much fits a pattern, and all spans with those that the random field adds."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = personal_data.personal_data(docs, personal_data.train_on(docs)).withColumn("base", F.filter("spans", lambda s: ~s["added"]))

    def written(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    kinds = F.transform("base", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in personal_data.KINDS]
    return found.select("doc_id", *counts, F.sha2(written("base"), 256).alias("base_sha256"), written("spans").alias("spans"))
