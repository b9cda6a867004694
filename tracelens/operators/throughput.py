"""Prefill and decode throughput: tokens per model, phase and second, spreading each request's
tokens evenly over its prefill or decode interval; the peak minute; per-second timelines of
busy models; and minute and hour rollups.

Times are whole microseconds throughout. For second s, tokens(s) = sum over intervals [a, b) of n * overlap([a, b), [s, s+1)) / (b - a).
The sum needs no ordering, so each interval explodes into the seconds it touches and Spark
aggregates them with map-side combining. Rollups are computed at their own width from the
range bounds, without materialising idle seconds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.grouping import by_any_column
from ..functions.joins import join_dimension
from ..functions.materialize import materialize
from .clean import phase_intervals, unique_requests

US = 1_000_000
HOUR = 3600 * US
SECONDS_PER_TASK = 2_000_000


def intervals(requests: DataFrame) -> DataFrame:
    """phase_intervals rows with tokens and a positive length, with a and b in epoch microseconds."""
    p = phase_intervals(unique_requests(requests))
    return p.where(F.col("tokens").isNotNull() & (F.col("end_at") > F.col("start_at"))).select(
        "chute_id",
        "phase",
        "tokens",
        F.unix_micros("start_at").alias("a"),
        F.unix_micros("end_at").alias("b"),
    )


def _start_of(t: F.Column, step: F.Column) -> F.Column:
    return t - F.pmod(t, step)


def _spread(iv: DataFrame, width: int) -> DataFrame:
    """Each interval's tokens over the `width`-second buckets it overlaps: (chute_id, phase, b0,
    tok), with b0 the bucket's start in epoch seconds. Of `_by_hour` rows, only buckets in the row's hour."""
    step = F.lit(width * US).cast("long")
    first, last = _start_of(F.col("a"), step), _start_of(F.col("b") - 1, step)
    hour = [c for c in iv.columns if c == "hour"]
    if hour:
        first, last = F.greatest(first, F.col("hour")), F.least(last, F.col("hour") + F.lit(HOUR) - step)
    ex = iv.withColumn("_b", F.explode(F.sequence(first, last, step)))
    overlap = F.least(F.col("b"), F.col("_b") + step) - F.greatest(F.col("a"), F.col("_b"))
    return ex.select(
        "chute_id",
        *hour,
        "phase",
        (F.col("_b") / US).cast("long").alias("b0"),
        (F.col("tokens") * overlap / (F.col("b") - F.col("a"))).alias("tok"),
    )


def _by_hour(iv: DataFrame) -> DataFrame:
    """One row per interval and `hour` (its start) that it overlaps, dealt out by model and hour, to as many
    tasks as keep each near SECONDS_PER_TASK seconds. All tokens of a second meet in one task, so sums grouped
    by model and hour first move no seconds."""
    seconds = iv.agg(F.sum(F.ceil((F.col("b") - F.col("a")) / US) + 1)).first()[0] or 0
    step = F.lit(HOUR).cast("long")
    hours = F.sequence(_start_of(F.col("a"), step), _start_of(F.col("b") - 1, step), step)
    return iv.withColumn("hour", F.explode(hours)).repartition(int(seconds) // SECONDS_PER_TASK + 1, "chute_id", "hour")


@by_any_column
def binned_throughput(requests: DataFrame) -> DataFrame:
    """Tokens per model, phase and whole second overlapped by at least one interval."""
    s = _spread(_by_hour(intervals(requests)), 1)
    return s.groupBy("chute_id", "hour", "phase", "b0").agg(F.sum("tok").alias("tokens")).select(
        "chute_id", "phase", F.timestamp_seconds("b0").alias("second"), "tokens"
    )


@by_any_column
def peak_minute_tokens(requests: DataFrame, min_peak: float = 1000.0) -> DataFrame:
    """Per model, the largest one-minute total of prefill and decode tokens and its minute
    (earliest on ties); kept marks models whose peak reaches min_peak."""
    per_min = _spread(intervals(requests), 60).groupBy("chute_id", "b0").agg(F.sum("tok").alias("t"))
    best = per_min.groupBy("chute_id").agg(F.max(F.struct(F.col("t"), (-F.col("b0")).alias("nb"))).alias("_m"))
    return best.select(
        "chute_id",
        F.col("_m.t").alias("peak"),
        F.timestamp_seconds(-F.col("_m.nb")).alias("peak_minute"),
        (F.col("_m.t") >= F.lit(min_peak)).alias("kept"),
    )


def phase_ranges(iv: DataFrame) -> DataFrame:
    """Per model: the whole seconds [floor(min a), ceil(max b)) covered by each phase.
    Columns: chute_id, p_lo, p_hi, d_lo, d_hi (null for a phase without intervals)."""
    r = iv.groupBy("chute_id", "phase").agg(
        F.floor(F.min("a") / US).cast("long").alias("lo"), F.ceil(F.max("b") / US).cast("long").alias("hi")
    )
    return r.groupBy("chute_id").agg(
        F.max(F.when(F.col("phase") == "prefill", F.col("lo"))).alias("p_lo"),
        F.max(F.when(F.col("phase") == "prefill", F.col("hi"))).alias("p_hi"),
        F.max(F.when(F.col("phase") == "decode", F.col("lo"))).alias("d_lo"),
        F.max(F.when(F.col("phase") == "decode", F.col("hi"))).alias("d_hi"),
    )


def _busy(requests: DataFrame, min_peak: float) -> DataFrame:
    return materialize(peak_minute_tokens(requests, min_peak).where("kept").select("chute_id"))


def _overlap(lo1: F.Column, hi1: F.Column, lo2: F.Column, hi2: F.Column) -> F.Column:
    # least and greatest skip nulls, so a missing range must be caught before.
    return F.when(lo1.isNotNull() & lo2.isNotNull(), F.greatest(F.least(hi1, hi2) - F.greatest(lo1, lo2), F.lit(0))).otherwise(0)


@by_any_column
def throughput_timeline(
    requests: DataFrame, range_start: str, range_end: str, min_peak: float = 1000.0
) -> DataFrame:
    """Per busy model, every timeline second in [range_start, range_end) with prefill and
    decode tokens (0 when idle). The timeline is the union of the prefill and decode ranges."""
    iv = intervals(requests)
    busy = _busy(requests, min_peak)
    rng = phase_ranges(iv).join(busy, on="chute_id", how="left_semi")
    lo = F.unix_seconds(F.lit(range_start).cast("timestamp"))
    hi = F.unix_seconds(F.lit(range_end).cast("timestamp"))
    parts = []
    for p in ("p", "d"):
        s_lo = F.greatest(F.col(f"{p}_lo"), lo)
        s_hi = F.least(F.col(f"{p}_hi"), hi)
        parts.append(
            rng.where(F.col(f"{p}_lo").isNotNull() & (s_lo < s_hi)).select(
                "chute_id", F.explode(F.sequence(s_lo, s_hi - F.lit(1))).alias("ts")
            )
        )
    seconds = parts[0].unionByName(parts[1]).distinct()
    binned = (
        _spread(iv.where((F.col("b") > lo * US) & (F.col("a") < hi * US)), 1)
        .where((F.col("b0") >= lo) & (F.col("b0") < hi))
        .groupBy("chute_id", F.col("b0").alias("ts"))
        .agg(
            F.sum(F.when(F.col("phase") == "prefill", F.col("tok"))).alias("prefill"),
            F.sum(F.when(F.col("phase") == "decode", F.col("tok"))).alias("decode"),
        )
    )
    out = seconds.join(binned, on=["chute_id", "ts"], how="left")
    ts = F.timestamp_seconds("ts")
    return out.select(
        "chute_id",
        F.col("ts").cast("long").alias("ts"),
        F.coalesce("prefill", F.lit(0.0)).alias("prefill"),
        F.coalesce("decode", F.lit(0.0)).alias("decode"),
        ts.alias("timestamp"),
        F.hour(ts).alias("hour"),
        F.to_date(ts).alias("date"),
    )


@by_any_column
def active_timeline(requests: DataFrame, min_peak: float = 1000.0, busy: DataFrame | None = None) -> DataFrame:
    """Per busy model, prefill and decode tokens of every second of the whole trace in which it
    processed any. Seconds left out are idle, so the table grows with the work, not the time.
    `busy`, the stored chute_id of the busy models, saves finding them again."""
    busy = _busy(requests, min_peak) if busy is None else busy
    rows = join_dimension(intervals(requests), busy, ["chute_id"], how="left_semi")
    of = lambda phase: F.coalesce(F.sum(F.when(F.col("phase") == phase, F.col("tok"))), F.lit(0.0)).alias(phase)
    tokens = _spread(_by_hour(rows), 1).groupBy("chute_id", "hour", F.timestamp_seconds("b0").alias("second"))
    return tokens.agg(of("prefill"), of("decode")).drop("hour")


WIDTHS = {"minute": 60, "hour": 3600}


@by_any_column
def throughput_rollup(requests: DataFrame, min_peak: float = 1000.0, busy: DataFrame | None = None) -> DataFrame:
    """Per busy model, width ('minute', 'hour') and bucket with timeline seconds: the seconds
    of the timeline in the bucket, and prefill and decode tokens summed over them divided by
    that count. Idle timeline seconds count as 0; seconds outside the timeline are not counted.
    `busy` is as in `active_timeline`."""
    busy = _busy(requests, min_peak) if busy is None else busy
    iv = join_dimension(intervals(requests), busy, ["chute_id"], how="left_semi")
    rng = phase_ranges(iv)
    outs = []
    for name, width in WIDTHS.items():
        lo_all = F.least(F.coalesce("p_lo", "d_lo"), F.coalesce("d_lo", "p_lo"))
        hi_all = F.greatest(F.coalesce("p_hi", "d_hi"), F.coalesce("d_hi", "p_hi"))
        first = F.floor(lo_all / F.lit(width)) * F.lit(width)
        last = (F.ceil(hi_all / F.lit(width)) - F.lit(1)) * F.lit(width)
        buckets = rng.withColumn("b0", F.explode(F.sequence(first.cast("long"), last.cast("long"), F.lit(width).cast("long"))))
        b_lo, b_hi = F.col("b0"), F.col("b0") + F.lit(width)
        both = F.col("p_lo").isNotNull() & F.col("d_lo").isNotNull()
        inter_lo = F.when(both, F.greatest("p_lo", "d_lo"))
        inter_hi = F.when(both, F.least("p_hi", "d_hi"))
        secs = (
            _overlap(b_lo, b_hi, F.col("p_lo"), F.col("p_hi"))
            + _overlap(b_lo, b_hi, F.col("d_lo"), F.col("d_hi"))
            - _overlap(b_lo, b_hi, inter_lo, inter_hi)
        )
        buckets = buckets.withColumn("seconds", secs.cast("long")).where(F.col("seconds") > 0).select("chute_id", "b0", "seconds")
        sums = _spread(iv, width).groupBy("chute_id", "b0").agg(
            F.sum(F.when(F.col("phase") == "prefill", F.col("tok"))).alias("_p"),
            F.sum(F.when(F.col("phase") == "decode", F.col("tok"))).alias("_d"),
        )
        b = buckets.join(sums, on=["chute_id", "b0"], how="left")
        outs.append(
            b.select(
                "chute_id",
                F.lit(name).alias("width"),
                F.timestamp_seconds("b0").alias("bucket_start"),
                "seconds",
                (F.coalesce("_p", F.lit(0.0)) / F.col("seconds")).alias("prefill"),
                (F.coalesce("_d", F.lit(0.0)) / F.col("seconds")).alias("decode"),
            )
        )
    return outs[0].unionByName(outs[1])
