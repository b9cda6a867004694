"""Per-user activity: requests and distinct models per user, their distributions and rank
curves, restricting a trace to its busiest models or users, and the access timelines that
sample users of a model (or models of a user).

Global orderings (ranks and position-based CDFs over all users) use `sequenced` with a chunk
key of (value, user-id prefix), so no single task sorts every user.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.expr import nonblank, seconds_between
from ..functions.sequence import auto_chunk_seconds, sequenced, time_chunk, value_chunk
from .clean import unique_requests


def _user_rows(requests: DataFrame) -> DataFrame:
    return unique_requests(requests).where(nonblank("user_id"))


def requests_per_user(requests: DataFrame) -> DataFrame:
    """Requests of each non-empty user_id."""
    return _user_rows(requests).groupBy("user_id").agg(F.count(F.lit(1)).alias("requests"))


def models_per_user(requests: DataFrame) -> DataFrame:
    """Distinct chute_id values of each non-empty user_id."""
    return _user_rows(requests).groupBy("user_id").agg(F.count_distinct("chute_id").alias("models"))


def position_cdf(per_user: DataFrame, value: str) -> DataFrame:
    """Users in ascending (value, user_id) order with cdf = i / (n - 1), i from 0; null when
    there is a single user."""
    s = sequenced(per_user, [], [value, "user_id"], value_chunk(value, "user_id"), pos="_pos", total="_n")
    cdf = F.when(F.col("_n") > 1, (F.col("_pos") - 1) / (F.col("_n") - 1))
    return s.select("user_id", value, cdf.cast("double").alias("cdf"))


def requests_per_user_cdf(requests: DataFrame) -> DataFrame:
    return position_cdf(requests_per_user(requests), "requests")


def models_per_user_cdf(requests: DataFrame) -> DataFrame:
    return position_cdf(models_per_user(requests), "models")


def user_rank_curves(requests: DataFrame) -> DataFrame:
    """Users ranked 1..n by requests and by distinct models, largest first, ties by user_id."""
    return rank_curves_of(requests_per_user(requests).join(models_per_user(requests), "user_id"))


def rank_curves_of(per_user: DataFrame) -> DataFrame:
    """user_rank_curves from a table of user_id, requests and models."""
    long = per_user.selectExpr("user_id", "stack(2, 'requests', requests, 'models', models) AS (measure, value)").withColumn("_neg", -F.col("value"))
    s = sequenced(long, ["measure"], ["_neg", "user_id"], value_chunk("_neg", "user_id"), pos="rank", total="_n")
    return s.select("measure", "user_id", F.col("value").cast("long").alias("value"), F.col("rank").cast("long").alias("rank"))


def user_sessions(requests: DataFrame, idle_seconds: float = 1800.0, chunk_seconds: int | None = None) -> DataFrame:
    """Per non-empty user, sessions of requests split wherever a request starts more than
    `idle_seconds` after the user's previous one, in (started_at, invocation_id) order.

    Rows: user_id, session (1, 2, ... in time order), session_start and session_end (first and
    last request start), requests, models (distinct chute_id) and duration_seconds.

    Two chained time-chunked scans per user (previous start, then a running count of session
    starts) let a user holding a large share of the trace span many tasks;
    the per-session totals are partial aggregations.
    """
    order = ["started_at", "invocation_id"]
    rows = requests.where(nonblank("user_id") & F.col("started_at").isNotNull()).select(
        "user_id", "invocation_id", "started_at", "chute_id"
    )
    if chunk_seconds is None:
        chunk_seconds = auto_chunk_seconds(rows, "started_at")
    chunk = time_chunk("started_at", chunk_seconds)
    gaps = sequenced(rows, ["user_id"], order, chunk, carry=["started_at"], distinct_on="invocation_id")
    idle = seconds_between("started_at", "prev_started_at") > F.lit(float(idle_seconds))
    starts = gaps.drop("_pos", "_total").withColumn(
        "_start", F.when(F.col("prev_started_at").isNull() | idle, F.lit(1)).otherwise(F.lit(0))
    )
    numbered = sequenced(starts, ["user_id"], order, chunk, weight="_start", pos="session")
    out = numbered.groupBy("user_id", F.col("session").cast("long").alias("session")).agg(
        F.min("started_at").alias("session_start"),
        F.max("started_at").alias("session_end"),
        F.count(F.lit(1)).alias("requests"),
        F.count_distinct("chute_id").alias("models"),
    )
    return out.withColumn("duration_seconds", seconds_between("session_end", "session_start"))


def top_entities(requests: DataFrame, by: str = "model", k: int = 20) -> DataFrame:
    """The k models (by='model') or non-empty users (by='user') with the most requests, ties to
    the smaller id, ranked from 1; k = -1 keeps all. Rows: by, entity, rank, requests."""
    d = unique_requests(requests)
    if by == "model":
        ent = d.select(F.col("chute_id").alias("entity"))
    elif by == "user":
        ent = d.where(nonblank("user_id")).select(F.col("user_id").alias("entity"))
    else:
        raise ValueError("by must be 'model' or 'user'")
    counts = ent.groupBy("entity").agg(F.count(F.lit(1)).alias("requests"))
    if k >= 0:
        top = counts.orderBy(F.desc("requests"), F.asc("entity")).limit(k)
        ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("requests"), F.asc("entity"))))
    else:
        counts = counts.withColumn("_neg", -F.col("requests"))
        ranked = sequenced(counts, [], ["_neg", "entity"], value_chunk("_neg", "entity"), pos="rank", total="_n")
    return ranked.select(F.lit(by).alias("by"), "entity", F.col("rank").cast("int").alias("rank"), "requests")


def top_traces(requests: DataFrame, k: int = 20) -> DataFrame:
    """top_entities for both models and users."""
    return top_entities(requests, "model", k).unionByName(top_entities(requests, "user", k))


def restrict_to_entities(requests: DataFrame, selected: DataFrame, by: str = "model") -> DataFrame:
    """The trace rows (one per request) of the selected entities."""
    key = "chute_id" if by == "model" else "user_id"
    keys = selected.where(F.col("by") == by).select(F.col("entity").alias(key))
    return unique_requests(requests).join(keys, on=key, how="left_semi")


def _sample_key(c: str) -> F.Column:
    return F.md5(F.concat(F.lit("42:"), F.col(c)))


def _access_timeline(
    requests: DataFrame, owner: str, member: str, min_members: int, max_members: int, idx: str, total: str
) -> DataFrame:
    everything = unique_requests(requests)
    d = everything.where(nonblank("user_id"))
    pairs = d.groupBy(owner, member).agg(F.min("started_at").alias("_first"))
    owners = pairs.groupBy(owner).agg(F.count(F.lit(1)).alias("_members")).where(F.col("_members") >= min_members)
    totals = everything.groupBy(owner).agg(F.count(F.lit(1)).alias(total))
    # Spark applies the rank limit before the shuffle too, so an owner of many members stays small.
    w_sample = Window.partitionBy(owner).orderBy(_sample_key(member), F.col(member))
    sampled = pairs.withColumn("_k", F.row_number().over(w_sample)).where(F.col("_k") <= max_members)
    sampled = sampled.join(owners.select(owner), on=owner).join(totals, on=owner)
    w_idx = Window.partitionBy(owner).orderBy("_first", member)
    sampled = sampled.withColumn(idx, (F.row_number().over(w_idx) - 1).cast("int")).select(owner, member, idx, total)
    return d.join(sampled, on=[owner, member], how="inner")


def user_access_timeline(requests: DataFrame, max_users: int = 240, min_users: int = 20) -> DataFrame:
    """For models with at least min_users users: every request of up to max_users users chosen
    by ascending md5 of '42:' + user_id, with users numbered from 0 by first request.
    model_requests counts all requests to the model, also those without a user."""
    out = _access_timeline(requests, "chute_id", "user_id", min_users, max_users, "user_idx", "model_requests")
    return out.select("chute_id", "invocation_id", "user_id", "started_at", "user_idx", F.col("model_requests").cast("long"))


def model_access_timeline(requests: DataFrame, max_models: int = 240, min_models: int = 8) -> DataFrame:
    """For users of at least min_models models: every request to up to max_models models chosen
    by ascending md5 of '42:' + chute_id, with models numbered from 0 by first use."""
    out = _access_timeline(requests, "user_id", "chute_id", min_models, max_models, "model_idx", "user_requests")
    return out.select("user_id", "invocation_id", "chute_id", "started_at", "model_idx", F.col("user_requests").cast("long"))
