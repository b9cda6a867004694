"""Ready-made corpus jobs: each takes a session and a folder of tables and returns its result.

The folder holds documents (doc_id, text, source, n_chars), labels (doc_id, quality), pages
(page_id, url, html) and benchmark (item_id, text) as Parquet.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.materialize import materialize
from ..sources.tables import read_table
from . import curriculum, decontamination, jaccard_join, language_id, quality_model, quality_rules, shard_ring, token_alignment, token_counts, warc

SHARDS = 8


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality score of every document; four fifths of the labels train it, the rest are held out."""
    docs, labels = read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    scored = quality_model.score_quality(docs, labels.where(~held_out), metadata_columns=("n_chars",))
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def document_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact token counts; the tokenizer file lies in the folder that TOKENIZER_DIR names."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return token_counts.count_tokens(read_table(spark, source_dir, "documents"), tokenizer)


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """What a training mix takes from each document, sorted by training position."""
    docs = read_table(spark, source_dir, "documents")
    return curriculum.mix(docs, curriculum.cycled_schedule(docs), curriculum.word_count(F.col("text")))


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every benchmark passage found in a document, with its place and its edits."""
    return decontamination.find_leaks(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "benchmark"))


def near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Class and number of links of every document among near-duplicates."""
    return jaccard_join.jaccard_join(read_table(spark, source_dir, "documents"))


def document_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts and the quality rules' verdict for every document."""
    return quality_rules.quality_report(read_table(spark, source_dir, "documents"))


def page_archives(spark: SparkSession, source_dir: str) -> DataFrame:
    """Archives all pages as WARC records and returns what the archives hold, without payloads."""
    return warc.archive_pages(read_table(spark, source_dir, "pages")).drop("payload", "url")


def document_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shard and slot of every document; shards are of nearly equal size in bytes."""
    text = F.coalesce(F.col("text"), F.lit(""))
    size, crc = (F.octet_length(text) + 1).cast("long"), F.crc32(text.cast("binary"))
    docs = materialize(read_table(spark, source_dir, "documents").select("doc_id", size.alias("size"), crc.alias("text_crc32")))
    placed = shard_ring.assign_shards(docs, SHARDS, "size", ["doc_id", "text_crc32"])
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Language of every document; three quarters of the documents teach it, the rest are held out."""
    docs = read_table(spark, source_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    judged = language_id.identify_languages(docs, docs.where(~held_out).select("text", "lang"))
    return judged.select("doc_id", held_out.alias("held_out"), F.col("language").alias("lang_pred"), "score", "accepted")


def document_token_links(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's tokens of two tokenizers, aligned; their files lie in the folder that TOKENIZER_DIR names."""
    tokenizer, model = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    return token_alignment.align_tokens(read_table(spark, source_dir, "documents"), tokenizer, model)
