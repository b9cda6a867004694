"""First-token latency for any range of dates, from small stored summaries.

A summary is a KLL sketch of one model's values on one date. Sketches merge without losing accuracy,
so a range of any length is answered from its days' summaries alone, and a date is added or
replaced without touching the others.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.expr import nan_to_null
from .clean import unique_requests

SKETCH_SIZE = 1000  # ranks are off by about 0.3% of the values
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def store_latency_days(requests: DataFrame, path: str) -> None:
    """Adds one summary per model and date of `requests` to those at `path`. They must hold all requests of
    their dates; a date stored before is replaced, as the latest summaries of a date count."""
    rows = unique_requests(requests).withColumn("ttft", nan_to_null("ttft")).where("ttft IS NOT NULL AND started_at IS NOT NULL")
    days = rows.groupBy("chute_id", F.to_date("started_at").alias("date")).agg(F.kll_sketch_agg_double("ttft", F.lit(SKETCH_SIZE)).alias("sketch"))
    stamp = F.struct(F.current_timestamp().alias("at"), F.lit(uuid.uuid4().hex).alias("run"))
    days.withColumn("stored", stamp).write.mode("append").parquet(path)


def read_latency_days(spark: SparkSession, path: str) -> DataFrame:
    """The summaries that count: chute_id, date and sketch."""
    stored = spark.read.parquet(path)
    latest = stored.groupBy("date").agg(F.max("stored").alias("stored"))
    return stored.join(latest, ["date", "stored"]).select("chute_id", "date", "sketch")


def every_week(days: DataFrame) -> DataFrame:
    """All ranges of seven consecutive dates from the first to the last date, as first_date and last_date."""
    span = days.agg(F.min("date").alias("low"), F.date_sub(F.max("date"), 6).alias("high")).where("low <= high")
    return span.select(F.explode(F.sequence("low", "high")).alias("first_date")).withColumn("last_date", F.date_add("first_date", 6))


def latency_in_ranges(days: DataFrame, ranges: DataFrame) -> DataFrame:
    """Per model and range (first_date, last_date, both included) with values: n and the approximate p50, p90
    and p99 of ttft, each one of the values."""
    dates = ranges.distinct().select("*", F.explode(F.sequence("first_date", "last_date")).alias("date"))
    merged = days.join(dates, "date").groupBy("chute_id", "first_date", "last_date").agg(F.kll_merge_agg_double("sketch").alias("all"))
    found = [F.kll_sketch_get_quantile_double("all", F.lit(q)).alias(name) for name, q in QUANTILES.items()]
    return merged.select("chute_id", "first_date", "last_date", F.kll_sketch_get_n_double("all").alias("n"), *found)
