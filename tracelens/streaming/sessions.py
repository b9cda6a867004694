"""User sessions kept up to date while the trace arrives as a stream.

Requests of one user within one idle timeout of each other are in one session, so each batch is first
reduced to one row per user and stretch of that length. These rows and the stored sessions of the same
users are then joined where they are close enough. A late request may thus lengthen a session or
join two; nothing older than the stored sessions is read again.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.expr import nonblank
from ..functions.versions import latest_version, read_latest, write_version
from . import FILES_PER_BATCH, request_stream

SESSION = "user_id string, session_start timestamp, session_end timestamp, requests long, model_ids array<string>"


def short_sessions(requests: DataFrame, idle_seconds: int) -> DataFrame:
    """One session per user and stretch of `idle_seconds` that holds requests."""
    stretch = F.floor(F.unix_micros("started_at") / (idle_seconds * 1_000_000))
    return requests.groupBy("user_id", stretch.alias("stretch")).agg(
        F.min("started_at").alias("session_start"),
        F.max("started_at").alias("session_end"),
        F.count(F.lit(1)).alias("requests"),
        F.collect_set("chute_id").alias("model_ids"),
    ).drop("stretch")


def join_sessions(parts: DataFrame, idle_seconds: int) -> DataFrame:
    """Joins a user's sessions that lie at most `idle_seconds` apart. A user has no more of them than the
    trace has such stretches."""
    in_order = Window.partitionBy("user_id").orderBy("session_start", "session_end")
    reached = F.max(F.unix_micros("session_end")).over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.coalesce(F.unix_micros("session_start") - reached > idle_seconds * 1_000_000, F.lit(True))
    numbered = parts.withColumn("_begins", begins.cast("int")).withColumn("_session", F.sum("_begins").over(in_order))
    return numbered.groupBy("user_id", "_session").agg(
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        F.sum("requests").alias("requests"),
        F.array_distinct(F.flatten(F.collect_list("model_ids"))).alias("model_ids"),
    ).drop("_session")


def streaming_sessions(
    spark: SparkSession, source_path: str, state_root: str, idle_seconds: int = 1800, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Reads what arrived since the last run and returns all sessions: user_id, session_start, session_end,
    requests and models. A session ends where the next request starts more than `idle_seconds` later.

    Requests without a user are ignored, and a repeated invocation_id counts once, also across batches and
    restarts. A batch replayed after a failure starts from the version before its own.
    """
    spark.conf.set("spark.sql.streaming.stateStore.providerClass",
                   "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    root = os.path.join(state_root, "sessions")

    def merge(batch: DataFrame, batch_id: int) -> None:
        stored = latest_version(batch.sparkSession, root, before=batch_id)
        new = short_sessions(batch, idle_seconds)
        if stored is None:
            write_version(join_sessions(new, idle_seconds), root, batch_id)
            return
        earlier, users = batch.sparkSession.read.parquet(stored[1]), batch.select("user_id").distinct()
        changed = join_sessions(new.unionByName(earlier.join(users, "user_id", "left_semi")), idle_seconds)
        write_version(changed.unionByName(earlier.join(users, "user_id", "left_anti")), root, batch_id)

    rows = request_stream(spark, source_path, files_per_batch).where(nonblank("user_id") & F.col("started_at").isNotNull())
    query = (
        rows.select("invocation_id", "user_id", "chute_id", "started_at")
        .dropDuplicates(["invocation_id"])
        .writeStream.foreachBatch(merge)
        .option("checkpointLocation", os.path.join(state_root, "checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    found = read_latest(spark, root)
    found = spark.createDataFrame([], SESSION) if found is None else found
    return found.select("user_id", "session_start", "session_end", "requests", F.size("model_ids").cast("long").alias("models"))
