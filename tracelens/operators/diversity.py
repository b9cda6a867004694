"""Model diversity per user: distinct models in consecutive blocks of a user's requests taken in
stored log order, and summaries of those counts.

Positions within a user come from a `sequenced` scan over the stored order (file, row index),
chunked by row-index ranges, so a very active user is not sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.expr import nonblank
from ..functions.sequence import sequenced
from ..functions.stats import box_stats, ecdf, histogram, quantiles

ROWS_PER_CHUNK = 1_000_000


def first_stored(requests: DataFrame) -> DataFrame:
    """One row per invocation_id, keeping the first stored copy (needs seq_file, seq_row)."""
    return requests.groupBy("invocation_id").agg(
        F.min(F.struct("seq_file", "seq_row")).alias("_seq"),
        F.first("user_id").alias("user_id"),
        F.first("chute_id").alias("chute_id"),
    ).select("invocation_id", "user_id", "chute_id", F.col("_seq.seq_file").alias("seq_file"), F.col("_seq.seq_row").alias("seq_row"))


def model_diversity(requests: DataFrame, window_size: int = 1000) -> DataFrame:
    """Per user, in stored order, consecutive blocks of window_size requests (the last may be
    shorter): window_idx from 0, requests in the block and distinct models in it."""
    d = first_stored(requests).where(nonblank("user_id") & F.col("chute_id").isNotNull())
    chunk = F.struct(F.col("seq_file"), F.floor(F.col("seq_row") / F.lit(ROWS_PER_CHUNK)).alias("c"))
    s = sequenced(d, ["user_id"], ["seq_file", "seq_row"], chunk, pos="_pos", total="_n")
    blocks = s.withColumn("window_idx", F.floor((F.col("_pos") - 1) / F.lit(window_size)).cast("long"))
    return blocks.groupBy("user_id", "window_idx").agg(
        F.count(F.lit(1)).alias("requests"), F.count_distinct("chute_id").alias("models")
    )


def diversity_summary(blocks: DataFrame) -> DataFrame:
    """Over all blocks: mean, median and P95 of distinct models, min, max, users and blocks."""
    base = blocks.agg(
        F.avg("models").alias("mean"),
        F.min("models").alias("min"),
        F.max("models").alias("max"),
        F.count_distinct("user_id").alias("users"),
        F.count(F.lit(1)).alias("windows"),
        F.lit(1).alias("_g"),
    )
    qs = quantiles(blocks.withColumn("_g", F.lit(1)), ["_g"], "models", {"median": 0.5, "p95": 0.95}).drop("n")
    return base.join(qs, on="_g", how="left").select("mean", "median", "p95", "min", "max", "users", "windows")


def diversity_histogram(blocks: DataFrame, bins: int = 50) -> DataFrame:
    """Equal-width bins of distinct models per block, empty bins included."""
    return histogram(blocks, "models", bins)


def diversity_ecdf(blocks: DataFrame) -> DataFrame:
    """ECDF of distinct models per block over all blocks."""
    e = ecdf(blocks, [], "models", name="models")
    return e.select(F.col("models").cast("long").alias("models"), "n", "cdf")


def diversity_top_users(blocks: DataFrame, top_n: int = 50) -> DataFrame:
    """Among users with at least 2 blocks, the top_n by block count (ties by user_id), each with
    Tukey box statistics of its distinct models per block."""
    per_user = blocks.groupBy("user_id").agg(F.count(F.lit(1)).alias("windows")).where(F.col("windows") >= 2)
    top = per_user.orderBy(F.desc("windows"), F.asc("user_id")).limit(top_n)
    from pyspark.sql import Window

    top = top.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("windows"), F.asc("user_id"))).cast("int"))
    chosen = blocks.join(top.select("user_id"), on="user_id", how="left_semi")
    box = box_stats(chosen.withColumn("models", F.col("models").cast("double")), ["user_id"], "models", fences="tukey")
    return top.join(box, on="user_id", how="inner").select(
        "rank", "user_id", "windows", "mean", "q1", "median", "q3", "whisker_lo", "whisker_hi", "n_outliers"
    )
