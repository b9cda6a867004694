"""Row-level preparation of request traces: de-duplication, derived columns, validity filters
and per-request derived measures (time per output token, prefill and decode intervals).

All are narrow transformations except `unique_requests` (one aggregation on hashes of the request
id) and `trim_outliers` (an exact per-model percentile).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.expr import blank_to_null, nan_to_null, seconds_between
from ..functions.joins import fits_broadcast, join_dimension
from ..functions.materialize import materialize
from ..functions.stats import quantiles


def unique_requests(invocations: DataFrame) -> DataFrame:
    """One row per invocation_id. Repeated log rows are exact copies, so any copy serves. A table without
    ids holds each request once and is returned as it is.

    Few ids repeat, so a first pass over hashes of the ids finds those that may, and only their rows are
    shuffled; all others stay where they are. The rows are read twice: pass a table or a plain selection.
    """
    if "invocation_id" not in invocations.columns:
        return invocations
    number = F.xxhash64("invocation_id")
    repeated = materialize(invocations.groupBy(number.alias("_id")).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select("_id"))
    if repeated.isEmpty():
        return invocations
    if not fits_broadcast(repeated):
        return invocations.dropDuplicates(["invocation_id"])
    among = lambda how: invocations.join(F.broadcast(repeated), number == F.col("_id"), how)
    return among("left_anti").unionAll(among("left_semi").dropDuplicates(["invocation_id"]))


def with_duration(df: DataFrame, start: str = "started_at", end: str = "completed_at") -> DataFrame:
    """Adds `duration`, end - start in seconds (negative allowed, null without an end)."""
    return df.withColumn("duration", seconds_between(end, start))


def derive_duration(invocations: DataFrame) -> DataFrame:
    """Drops invocation_id and adds each request's duration in seconds. Repeats are kept."""
    return with_duration(invocations).drop("invocation_id")


def backfill_tps(day_requests: DataFrame) -> DataFrame:
    """Fills missing completion_tps from (input + output) / duration where both counts are known
    (non-null and not -1) and duration > 0, and records total_tokens on exactly those rows."""
    i, o, d = F.col("input_tokens"), F.col("output_tokens"), F.col("duration")
    fill = (
        F.col("completion_tps").isNull()
        & i.isNotNull()
        & o.isNotNull()
        & (i != -1)
        & (o != -1)
        & d.isNotNull()
        & (d > 0)
    )
    total = i + o
    return day_requests.withColumn(
        "total_tokens", F.when(fill, total).otherwise(F.lit(None).cast("long"))
    ).withColumn("completion_tps", F.when(fill, total / d).otherwise(F.col("completion_tps")))


def of_large_groups(rows: DataFrame, by: str, min_rows: int, sizes: DataFrame | None = None) -> DataFrame:
    """The rows of groups with at least `min_rows` rows, which are not shuffled for it. `rows` is read twice, or
    once if `sizes` holds the number of `rows` of each group."""
    if sizes is None:
        sizes = rows.groupBy(by).agg(F.count(F.lit(1)).alias("rows"))
    return join_dimension(rows, materialize(sizes.where(F.col("rows") >= min_rows).select(by)), [by], how="left_semi")


def filter_valid(df: DataFrame, columns: Sequence[str] = ("ttft", "input_tokens")) -> DataFrame:
    """Keeps rows where none of `columns` is null; NaN counts as null, -1 is kept."""
    cond = F.lit(True)
    for c in columns:
        dtype = dict(df.dtypes)[c]
        present = F.col(c).isNotNull()
        if dtype in ("double", "float"):
            present = present & ~F.isnan(F.col(c))
        cond = cond & present
    return df.where(cond)


def eligible_groups(df: DataFrame, by: Sequence[str], min_rows: int = 1000, distinct: str | None = None) -> DataFrame:
    """Rows of the groups of `by` that hold at least `min_rows` rows (or, with `distinct`, at
    least `min_rows` distinct non-null values of that column). The group sizes are one small
    aggregate, semi-joined back, so the rows are not grouped."""
    size = F.count(F.lit(1)) if distinct is None else F.count_distinct(F.col(distinct))
    keep = df.groupBy(*by).agg(size.alias("_size")).where(F.col("_size") >= min_rows).select(*by)
    return df.join(keep, on=list(by), how="left_semi")


def trim_outliers(
    df: DataFrame,
    column: str = "ttft",
    p: float = 99.9,
    by: Sequence[str] = ("chute_id",),
    key: str = "invocation_id",
) -> DataFrame:
    """Keeps rows whose value is non-null and at or below its group's interpolated p-th
    percentile. Rows: key, *by, value, threshold."""
    base = df.select(key, *by, nan_to_null(F.col(column).cast("double")).alias("value")).where(
        F.col("value").isNotNull()
    )
    thr = quantiles(base, list(by), "value", {"threshold": p / 100.0}).select(*by, "threshold")
    return join_dimension(base, thr, by, how="inner").where(F.col("value") <= F.col("threshold")).select(
        key, *by, "value", "threshold"
    )


def request_tpot(requests: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Time per output token of streamed requests: (duration - ttft) / (output_tokens - 1) for
    ttft > 0, output_tokens > 1 and a known duration; only rows with tpot > 0 are kept.
    Expects one row per request; `keep` names further columns to carry along."""
    d = with_duration(requests)
    ttft = nan_to_null("ttft")
    tpot = (F.col("duration") - ttft) / (F.col("output_tokens") - F.lit(1))
    return (
        d.where((ttft > 0) & (F.col("output_tokens") > 1) & F.col("duration").isNotNull())
        .withColumn("tpot", tpot)
        .where(F.col("tpot") > 0)
        .select("invocation_id", "chute_id", "started_at", "ttft", "duration", "output_tokens", "tpot", *keep)
    )


def phase_intervals(requests: DataFrame) -> DataFrame:
    """Prefill [start, start + ttft) carrying input tokens when ttft > 0; decode
    [start + ttft, completed_at) carrying output tokens when 0 <= ttft < duration.
    rate = tokens / interval seconds. Expects one row per request."""
    d = with_duration(requests).withColumn("_ttft", nan_to_null("ttft"))
    start_us = F.unix_micros("started_at")
    ttft_us = F.round(F.col("_ttft") * F.lit(1_000_000.0)).cast("long")
    prefill = F.struct(
        F.lit("prefill").alias("phase"),
        F.timestamp_micros(start_us).alias("start_at"),
        F.timestamp_micros(start_us + ttft_us).alias("end_at"),
        F.col("input_tokens").alias("tokens"),
        (F.col("_ttft") > 0).alias("ok"),
        F.col("_ttft").alias("len"),
    )
    decode_ok = (
        F.col("completed_at").isNotNull()
        & F.col("output_tokens").isNotNull()
        & (F.col("_ttft") >= 0)
        & (F.col("_ttft") < F.col("duration"))
    )
    decode = F.struct(
        F.lit("decode").alias("phase"),
        F.timestamp_micros(start_us + ttft_us).alias("start_at"),
        F.col("completed_at").alias("end_at"),
        F.col("output_tokens").alias("tokens"),
        decode_ok.alias("ok"),
        (F.col("duration") - F.col("_ttft")).alias("len"),
    )
    ids = [c for c in ("invocation_id", "chute_id") if c in d.columns]
    out = d.select(*ids, F.inline(F.array(prefill, decode)))
    out = out.where(F.coalesce(F.col("ok"), F.lit(False)) & F.col("tokens").isNotNull())
    return out.select(
        *ids,
        "phase",
        "start_at",
        "end_at",
        "tokens",
        (F.col("tokens") / F.col("len")).alias("rate"),
    )


PROBLEM_ORDER = ["no_completion", "negative_duration", "missing_tokens", "negative_tokens", "bad_ttft"]


def clean_invocations(invocations: DataFrame) -> DataFrame:
    """One row per distinct request with `duration` and `problem`: null when clean, else the
    first that applies of no_completion, negative_duration, missing_tokens, negative_tokens,
    bad_ttft. NaN ttft becomes null and an empty user_id becomes null."""
    d = unique_requests(invocations)
    i, o, t = F.col("input_tokens"), F.col("output_tokens"), F.col("ttft")
    problem = (
        F.when(F.col("completed_at").isNull(), F.lit("no_completion"))
        .when(F.col("completed_at") < F.col("started_at"), F.lit("negative_duration"))
        .when(i.isNull() | o.isNull(), F.lit("missing_tokens"))
        .when((i == -1) | (o == -1), F.lit("negative_tokens"))
        .when(F.isnan(t) | (t < 0), F.lit("bad_ttft"))
    )
    return d.select(
        "invocation_id",
        "chute_id",
        "function_name",
        blank_to_null("user_id").alias("user_id"),
        "started_at",
        "completed_at",
        "input_tokens",
        "output_tokens",
        nan_to_null("ttft").alias("ttft"),
        seconds_between("completed_at", "started_at").alias("duration"),
        problem.alias("problem"),
    )
