"""Incremental maintenance of model totals and per-minute load while the trace arrives as a
stream of Parquet files.

Both use Structured Streaming's own state: `dropDuplicates` on the request id remembers every
id it has seen (so a repeat never counts twice, across batches and restarts), and the grouped
aggregation keeps running totals per key. Each micro-batch's changed keys are upserted into a
versioned result table; a batch replayed after a failure writes its version anew, and the
checkpoint records progress, so a restart neither loses nor double-counts rows. No watermark is
used: rows logged days late still update their minute.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.expr import nonblank
from ..functions.versions import latest_version, read_latest, write_version

# Every batch rewrites the result table, so a batch takes many files.
FILES_PER_BATCH = 1000


def upsert_into(root: str, keys: list[str]):
    """A foreachBatch function replacing the rows of `keys` present in the batch.

    The version numbered like the batch holds the table after it. A repeated batch starts from the
    version before its own, so the upsert is idempotent. Of the versions that one run writes, the
    last two are kept: the result, and the one that a repeated last batch starts from.
    """
    written: list[str] = []

    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        before = latest_version(spark, root, before=batch_id)
        merged = batch
        if before is not None:
            earlier = spark.read.parquet(before[1])
            merged = earlier.join(batch.select(*keys), on=keys, how="left_anti").unionByName(batch)
        written.append(write_version(merged, root, batch_id))
        if len(written) > 2:
            old = spark._jvm.org.apache.hadoop.fs.Path(written.pop(0))
            old.getFileSystem(spark._jsc.hadoopConfiguration()).delete(old, True)

    return run


def _run(stream: DataFrame, root: str, keys: list[str], checkpoint: str, output_mode: str = "update") -> None:
    q = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(upsert_into(root, keys))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


def request_stream(spark: SparkSession, source_path: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """The trace (a Parquet folder, or one Parquet file) as a stream of files, oldest first."""
    schema = spark.read.parquet(source_path).schema
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
    jpath = spark._jvm.org.apache.hadoop.fs.Path(source_path)
    fs = jpath.getFileSystem(spark._jsc.hadoopConfiguration())
    if fs.getFileStatus(jpath).isFile():
        # A single-file table: watch its folder for that file name only.
        return reader.option("pathGlobFilter", os.path.basename(source_path)).parquet(os.path.dirname(source_path))
    return reader.parquet(source_path)


def streaming_model_stats(
    spark: SparkSession, source_path: str, state_root: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Keeps per-model requests, token sums (null adds 0, -1 adds -1) and distinct non-empty
    users up to date from the streamed trace; returns the current table."""
    spark.conf.set("spark.sql.streaming.stateStore.providerClass",
                   "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    rows = request_stream(spark, source_path, files_per_batch).dropDuplicates(["invocation_id"])
    totals = rows.groupBy("chute_id").agg(
        F.count(F.lit(1)).alias("requests"),
        F.sum(F.coalesce("input_tokens", F.lit(0))).alias("input_tokens"),
        F.sum(F.coalesce("output_tokens", F.lit(0))).alias("output_tokens"),
    )
    _run(totals, os.path.join(state_root, "totals"), ["chute_id"], os.path.join(state_root, "ckpt_totals"))
    pairs = (
        request_stream(spark, source_path, files_per_batch)
        .where(nonblank("user_id"))
        .select("chute_id", "user_id")
        .dropDuplicates(["chute_id", "user_id"])
        .groupBy("chute_id")
        .agg(F.count(F.lit(1)).alias("users"))
    )
    _run(pairs, os.path.join(state_root, "users"), ["chute_id"], os.path.join(state_root, "ckpt_users"))
    t = read_latest(spark, os.path.join(state_root, "totals"))
    u = read_latest(spark, os.path.join(state_root, "users"))
    out = t.join(u, on="chute_id", how="left") if u is not None else t.withColumn("users", F.lit(0))
    return out.select(
        "chute_id",
        F.col("requests").cast("long"),
        F.col("input_tokens").cast("long"),
        F.col("output_tokens").cast("long"),
        F.coalesce("users", F.lit(0)).cast("long").alias("users"),
    )


def streaming_minute_load(
    spark: SparkSession, source_path: str, state_root: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Keeps per-model, per-minute requests and token sums up to date from the streamed trace;
    late rows update their minute. Returns the current table."""
    spark.conf.set("spark.sql.streaming.stateStore.providerClass",
                   "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    rows = request_stream(spark, source_path, files_per_batch).dropDuplicates(["invocation_id"])
    load = rows.groupBy("chute_id", F.date_trunc("minute", "started_at").alias("minute")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.sum(F.coalesce("input_tokens", F.lit(0))).alias("input_tokens"),
        F.sum(F.coalesce("output_tokens", F.lit(0))).alias("output_tokens"),
    )
    root = os.path.join(state_root, "minute_load")
    _run(load, root, ["chute_id", "minute"], os.path.join(state_root, "ckpt_minute_load"))
    return read_latest(spark, root).select(
        "chute_id", "minute", F.col("requests").cast("long"), F.col("input_tokens").cast("long"), F.col("output_tokens").cast("long")
    )
