"""Approximate aggregates for traces too large to count exactly.

Distinct users use mergeable HLL sketches (Apache DataSketches, exposed by Spark as
hll_sketch_agg): they combine on the map side, can be stored and unioned across days or
models, and are exact for small counts, where the sketch keeps its list of hashed values.
Percentiles use Spark's bounded-memory quantile summary (percentile_approx).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.expr import nan_to_null, nonblank
from .clean import unique_requests

# 2^12 registers: relative standard error about 1.6%.
HLL_LG_K = 12
# Rank error of percentile_approx is about n / accuracy.
PERCENTILE_ACCURACY = 10_000


def user_sketches_per_model_day(requests: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Per model and UTC date with at least one non-empty user: an HLL sketch of its non-empty
    users and the exact number of distinct requests."""
    user = F.when(nonblank("user_id"), F.col("user_id"))
    # Repeats go first: a distinct count beside the sketch would shuffle one sketch per request.
    out = unique_requests(requests).groupBy("chute_id", F.to_date("started_at").alias("date")).agg(
        F.hll_sketch_agg(user, lg_k).alias("users_sketch"),
        F.count(F.lit(1)).alias("requests"),
        F.count(user).alias("_with_user"),
    )
    return out.where(F.col("_with_user") > 0).drop("_with_user")


def approx_users_per_model_day(requests: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated distinct users per model and date, with exact request counts."""
    s = user_sketches_per_model_day(requests, lg_k)
    return s.select(
        "chute_id", "date", F.hll_sketch_estimate("users_sketch").cast("long").alias("users_est"), "requests"
    )


def approx_ttft_percentiles(requests: DataFrame, accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Per model: exact count of ttft values and approximate P50, P90 and P99."""
    d = unique_requests(requests).withColumn("ttft", nan_to_null("ttft")).where(F.col("ttft").isNotNull())
    agg = d.groupBy("chute_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("ttft", [0.5, 0.9, 0.99], accuracy).alias("_p"),
    )
    return agg.select("chute_id", "n", F.col("_p")[0].alias("p50"), F.col("_p")[1].alias("p90"), F.col("_p")[2].alias("p99"))
