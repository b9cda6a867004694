"""Requests beside other sources: the catalog of their time, another machine's log, another trace."""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.expr import monotone_bucket, nan_to_null
from ..functions.joins import join_dimension
from ..functions.materialize import materialize
from ..functions.sequence import sequenced
from ..functions.stats import chunk_bits
from ..session import send_package
from .clean import unique_requests


def name_at_request(requests: DataFrame, history: DataFrame) -> DataFrame:
    """One row per request with the name its model had when it started: invocation_id, chute_id,
    started_at, model_name and named_at, the snapshot that gave the name.

    `history` has one row per snapshot_at and chute_id with the name. The latest snapshot up to the start
    counts that names the model, or else the earliest later one. Without any, the name is the id and
    named_at is null. Each snapshot serves a stretch of time; stretches are cut at midnight and joined on
    model and date, so a request meets one day's snapshots, however long the history is.
    """
    rows = unique_requests(requests).select("invocation_id", "chute_id", "started_at")
    span = rows.agg(F.min(F.unix_micros("started_at")), F.max(F.unix_micros("started_at"))).first()
    first, last = (F.timestamp_micros(F.lit(at).cast("long")) for at in span)
    in_order = Window.partitionBy("chute_id").orderBy("snapshot_at")
    begins = F.when(F.lag("snapshot_at").over(in_order).isNull(), F.least("snapshot_at", first)).otherwise(F.col("snapshot_at"))
    ends = F.coalesce(F.lead("snapshot_at").over(in_order), F.greatest("snapshot_at", last) + F.expr("INTERVAL 1 DAY"))
    stretches = history.select("chute_id", "name", "snapshot_at", begins.alias("begins"), ends.alias("ends"))
    # Only the trace's own days are wanted.
    low, high = F.greatest(F.to_date("begins"), F.to_date(first)), F.least(F.to_date("ends"), F.to_date(last))
    days = stretches.where(low <= high).select("*", F.explode(F.sequence(low, high)).alias("day"))
    names = days.groupBy("chute_id", "day").agg(F.collect_list(F.struct("begins", "ends", "name", "snapshot_at")).alias("names"))
    named = join_dimension(rows.withColumn("day", F.to_date("started_at")), names, ["chute_id", "day"])
    at_start = F.get(F.filter("names", lambda n: (n["begins"] <= F.col("started_at")) & (F.col("started_at") < n["ends"])), F.lit(0))
    return named.withColumn("_name", at_start).select(
        "invocation_id", "chute_id", "started_at", F.coalesce("_name.name", "chute_id").alias("model_name"), F.col("_name.snapshot_at").alias("named_at")
    )


def match_traces(records: DataFrame, requests: DataFrame, tolerance: float = 2.0) -> DataFrame:
    """Which record of another machine's log is which request: record_id, chute_id, timestamp, invocation_id
    and offset_seconds (record minus request), the last two null for a record without a request.

    A pair has the same model and token counts (null and -1 are both missing) and times at most `tolerance`
    seconds apart. Pairs are one to one and as many as possible: both logs are read together in order
    of time, and each row takes the oldest waiting row of the other log. As all rows wait equally long,
    that one runs out first, so no other choice gives more pairs. A task holds the waiting rows only.
    """
    send_package(records.sparkSession)
    wait = round(tolerance * 1_000_000)
    first, last = records.agg(F.min(F.unix_micros("timestamp")), F.max(F.unix_micros("timestamp"))).first()
    near = F.unix_micros("started_at").between(F.lit(first).cast("long") - wait, F.lit(last).cast("long") + wait)
    counts = [F.coalesce(c, F.lit(-1)).alias(c) for c in ("input_tokens", "output_tokens")]
    ours = unique_requests(requests.where(near)).select("chute_id", *counts, F.unix_micros("started_at").alias("at"), F.lit(False).alias("theirs"), F.col("invocation_id").alias("id"))
    theirs = records.select("chute_id", *counts, F.unix_micros("timestamp").alias("at"), F.lit(True).alias("theirs"), F.col("record_id").alias("id"))
    alike = ["chute_id", "input_tokens", "output_tokens"]
    rows = ours.unionByName(theirs).repartition(*alike).sortWithinPartitions(*alike, "at", "theirs", "id")

    def paired(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        group, waiting, side = None, deque(), None
        for batch in batches:
            out = []
            for *key, at, theirs, name in batch[[*alike, "at", "theirs", "id"]].itertuples(index=False):
                while waiting and (key != group or waiting[0][0] < at - wait):
                    past, alone = waiting.popleft()
                    if side:
                        out.append((alone, group[0], past, None, None))
                group = key
                if waiting and side != theirs:
                    other, partner = waiting.popleft()
                    record, request = ((name, at), (partner, other)) if theirs else ((partner, other), (name, at))
                    out.append((record[0], key[0], record[1], request[0], (record[1] - request[1]) / 1e6))
                else:
                    waiting.append((at, name))
                    side = theirs
            yield pd.DataFrame(out, columns=columns)
        if side:
            yield pd.DataFrame([(alone, group[0], past, None, None) for past, alone in waiting], columns=columns)

    columns = ["record_id", "chute_id", "at", "invocation_id", "offset_seconds"]
    found = rows.mapInPandas(paired, "record_id string, chute_id string, at long, invocation_id string, offset_seconds double")
    return found.select("record_id", "chute_id", F.timestamp_micros("at").alias("timestamp"), "invocation_id", "offset_seconds")


def trace_distance(day_requests: DataFrame, requests: DataFrame) -> DataFrame:
    """How far the one-day trace's distributions lie from the thirty-day trace's (Kolmogorov-Smirnov): one row
    per chute_id and metric (input_tokens, output_tokens, ttft) with values in both: day_values,
    month_values and distance, the largest difference between the shares of values up to any number.

    Values that are null, NaN or negative are ignored. Equal values are counted before any shuffle.
    """
    metrics = ["input_tokens", "output_tokens", "ttft"]
    stacked = ", ".join(f"'{m}', CAST({m} AS DOUBLE)" for m in metrics)
    values = lambda df, day: df.withColumn("ttft", nan_to_null("ttft")).selectExpr("chute_id", f"stack(3, {stacked}) AS (metric, value)", f"{day} AS day")
    both = values(day_requests, 1).unionAll(values(unique_requests(requests), 0)).where("value >= 0")
    by = ["chute_id", "metric"]
    counts = materialize(both.groupBy(*by, "value").agg(F.sum("day").alias("day"), F.count_if(F.col("day") == 0).alias("month")))
    totals = counts.groupBy(*by).agg(F.sum("day").alias("day_values"), F.sum("month").alias("month_values")).where("day_values > 0 AND month_values > 0")
    chunk = monotone_bucket("value", chunk_bits(counts.count()))
    running = sequenced(counts, by, ["value"], chunk, weight="month", pos="month_le", sums={"day_le": F.col("day")})
    apart = F.abs(F.col("day_le") / F.col("day_values") - F.col("month_le") / F.col("month_values"))
    return running.join(totals, by).groupBy(*by, "day_values", "month_values").agg(F.max(apart).alias("distance"))
