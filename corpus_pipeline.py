"""From raw documents to training shards: quality rules, near-duplicate removal, benchmark
decontamination, source mixing and sharding.

Every stage takes the session, the documents that the stage before kept and the folder of tables,
and returns a DataFrame. `run` writes each result as Parquet to the session's shared folder, so a
stage reads stored rows and a lost executor repeats no earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracelens.functions.materialize import materialize
from tracelens.llm import curriculum, decontamination, jaccard_join, quality_rules, shard_ring
from tracelens.sources.tables import read_table

SHARDS = 8


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules keep."""
    return quality_rules.keep_good(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, that with the smallest id, of each group of near-duplicates."""
    return jaccard_join.one_per_class(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in which no benchmark passage was found."""
    return decontamination.without_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in training order, each as often as the mix of sources takes it."""
    return curriculum.mixed_documents(docs, curriculum.cycled_schedule(docs), curriculum.word_count(F.col("text")))


def assign_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with their shard, of nearly equal size in bytes, and their slot in it."""
    sized = docs.withColumn("n_bytes", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long"))
    return shard_ring.assign_shards(sized, SHARDS, "n_bytes", ["doc_id"])


STAGES = [
    ("quality rules", apply_quality_rules),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mix", mix_sources),
    ("shards", assign_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages, one after the other, over the documents of a folder of tables."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
