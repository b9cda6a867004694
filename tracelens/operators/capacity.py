"""What serving capacity the trace asks for: requests in flight, the cost of unloading idle models,
next week's load, models called one after another, catalog coverage, and the main measures of the
trace by any grouping column.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.expr import nan_to_null, nonblank
from ..functions.materialize import materialize
from ..functions.sequence import auto_chunk_seconds, sequenced, time_chunk
from ..functions.stats import quantiles
from ..sources.catalog import catalog_history, snapshot_times
from .arrivals import inter_arrival
from .clean import unique_requests
from .models import attach_model_name
from .throughput import peak_minute_tokens

HOUR = 3_600_000_000  # microseconds


def concurrency_by_hour(requests: DataFrame) -> DataFrame:
    """Per model and UTC hour with a request in flight: the mean and the largest number in flight,
    and when that was first reached.

    A request is in flight from its start until just before its completion. Starts and ends are
    summed per instant, and a running sum over instants, dealt out by time, gives the level; each
    hour's start is an instant too, so requests carried over from earlier hours count.
    """
    spans = unique_requests(requests).where(F.col("completed_at") > F.col("started_at"))
    spans = materialize(spans.select("chute_id", F.unix_micros("started_at").alias("a"), F.unix_micros("completed_at").alias("b")))
    hour_of = lambda t: t - F.pmod(t, F.lit(HOUR))
    parts = spans.withColumn("hour", F.explode(F.sequence(hour_of(F.col("a")), hour_of(F.col("b") - 1), F.lit(HOUR))))
    busy = F.least(F.col("b"), F.col("hour") + HOUR) - F.greatest("a", "hour")
    hours = materialize(parts.groupBy("chute_id", "hour").agg((F.sum(busy) / HOUR).alias("mean_in_flight")))
    changes = [spans.select("chute_id", F.col("a").alias("t"), F.lit(1).alias("d")), spans.select("chute_id", F.col("b").alias("t"), F.lit(-1).alias("d"))]
    changes.append(hours.select("chute_id", F.col("hour").alias("t"), F.lit(0).alias("d")))
    instants = reduce(DataFrame.unionAll, changes).groupBy("chute_id", "t").agg(F.sum("d").alias("d"))
    chunk = time_chunk(F.timestamp_micros("t"), auto_chunk_seconds(requests, "started_at"))
    level = sequenced(instants, ["chute_id"], ["t"], chunk, weight="d", pos="level")
    peak = level.groupBy("chute_id", hour_of(F.col("t")).alias("hour")).agg(F.max(F.struct("level", (-F.col("t")).alias("t"))).alias("peak"))
    return hours.join(peak, ["chute_id", "hour"]).select(
        "chute_id",
        F.timestamp_micros("hour").alias("hour_start"),
        "mean_in_flight",
        F.col("peak.level").cast("long").alias("peak_in_flight"),
        F.timestamp_micros(-F.col("peak.t")).alias("peak_at"),
    )


def keep_alive_simulation(requests: DataFrame, timeouts: Sequence[int] = (60, 300, 900, 3600)) -> DataFrame:
    """Per model and idle timeout in seconds: how often the model would be loaded, and for how long,
    if it were unloaded once no request ran for that time.

    A request runs from its start to its completion, or only at its start if the completion is
    missing or earlier. One scan in start order finds the pauses in which a model runs nothing: they last from
    the latest end so far to the next start. A pause longer than a timeout costs one cold start and keeps the
    model loaded for the timeout, a shorter one bridges two requests. Every timeout is then a sum over the
    same pauses.
    """
    start, end = F.unix_micros("started_at"), F.unix_micros("completed_at")
    runs = unique_requests(requests).select("chute_id", start.alias("start"), F.greatest(start, end).alias("end"))
    chunk = time_chunk(F.timestamp_micros("start"), auto_chunk_seconds(requests, "started_at"))
    sizes = requests.groupBy("chute_id").agg(F.count(F.lit(1)).alias("rows"))  # repeated requests don't matter here
    runs = sequenced(runs, ["chute_id"], ["start"], chunk, carry=["start"], highest={"busy_until": F.col("end")}, following=True, sizes=sizes)
    pause = F.when(F.col("next_start") > F.col("busy_until"), F.col("next_start") - F.col("busy_until"))
    runs = runs.select("chute_id", "start", "end", pause.alias("pause"))

    limits = {seconds: F.lit(seconds * 1_000_000) for seconds in timeouts}
    whole = F.max("end") - F.min(F.coalesce("start", "end"))
    per_model = runs.groupBy("chute_id").agg(
        F.count(F.lit(1)).alias("requests"),
        F.coalesce(whole - F.coalesce(F.sum("pause"), F.lit(0)), F.lit(0)).alias("work"),
        *[F.count_if(F.col("pause") > limit).alias(f"unloads_{s}") for s, limit in limits.items()],
        *[F.coalesce(F.sum(F.when(F.col("pause") > limit, limit).otherwise(F.col("pause"))), F.lit(0)).alias(f"bridged_{s}") for s, limit in limits.items()],
    )

    def outcome(seconds: int, limit: Column) -> Column:
        idle = F.col(f"bridged_{seconds}") + limit  # the last stretch ends with a full timeout
        return F.struct(
            F.lit(seconds).alias("timeout_seconds"),
            "requests",
            (F.col(f"unloads_{seconds}") + 1).alias("cold_starts"),
            ((F.col("work") + idle) / 1_000_000).alias("loaded_seconds"),
            (idle / 1_000_000).alias("idle_seconds"),
        )

    outcomes = F.explode(F.array(*[outcome(s, limit) for s, limit in limits.items()]))
    return per_model.select("chute_id", outcomes.alias("o")).select("chute_id", "o.*")


def hourly_load_forecast(requests: DataFrame, test_hours: int = 168, prior_days: int = 30) -> DataFrame:
    """Per model and hour of the trace's last week: the requests that came, those of the same hour a
    week earlier, and the number forecast from the hours before the test week alone.

    Single hours of most models are noisy, so the forecast joins three averages: the model's mean
    load, the daily shape that all models share, and the model's own mean at that hour of day. The
    own mean counts with the days seen, the shared shape with `prior_days`. Models without earlier
    requests are forecast at 0.
    """
    hour = F.floor(F.unix_micros("started_at") / HOUR).cast("long").alias("hour")
    load = materialize(unique_requests(requests).groupBy("chute_id", hour).agg(F.count(F.lit(1)).alias("load")))
    first, last = load.agg(F.coalesce(F.min("hour"), F.lit(0)), F.coalesce(F.max("hour"), F.lit(0))).first()
    start = last - test_hours + 1

    of_day = F.pmod("hour", F.lit(24)).alias("of_day")
    learned = load.where(F.col("hour") < start)
    own = learned.groupBy("chute_id", of_day).agg(F.sum("load").alias("own"))
    level = own.groupBy("chute_id").agg((F.sum("own") / max(start - first, 1)).alias("level"))
    hours = F.explode(F.sequence(F.lit(first), F.lit(max(start - 1, first))))
    days = load.sparkSession.range(1).select(hours.alias("hour")).groupBy(of_day).agg(F.count(F.lit(1)).alias("days"))
    shared = own.groupBy("of_day").agg(F.sum("own").alias("shared")).join(days, "of_day", "right")
    mean = shared.agg((F.sum("shared") / F.sum("days")).alias("mean"))
    shape = shared.join(F.broadcast(mean)).select("of_day", "days", F.try_divide(F.col("shared") / F.col("days"), F.col("mean")).alias("shape"))

    week = load.select("chute_id").distinct().withColumn("hour", F.explode(F.sequence(F.lit(start), F.lit(last))))
    week = week.withColumn("of_day", of_day)
    before = load.select("chute_id", (F.col("hour") + 168).alias("hour"), F.col("load").alias("baseline"))
    out = week.join(load, ["chute_id", "hour"], "left").join(before, ["chute_id", "hour"], "left")
    out = out.join(own, ["chute_id", "of_day"], "left").join(level, "chute_id", "left").join(F.broadcast(shape), "of_day", "left")
    zero = lambda c: F.coalesce(c, F.lit(0))
    expected = zero(F.col("level") * F.col("shape"))
    return out.select(
        "chute_id",
        F.timestamp_micros(F.col("hour") * HOUR).alias("hour_start"),
        zero("load").alias("actual"),
        zero("baseline").alias("baseline"),
        ((zero("own") + prior_days * expected) / (zero("days") + prior_days)).alias("forecast"),
    )


def model_transitions(requests: DataFrame) -> DataFrame:
    """How often a user's request to one model is followed by one to another (or the same), by how
    many users, and the share among all that follow the first model."""
    rows = requests.where(nonblank("user_id")).select("user_id", "invocation_id", "started_at", "chute_id")
    chunk = time_chunk("started_at", auto_chunk_seconds(requests, "started_at"))
    steps = sequenced(rows, ["user_id"], ["started_at", "invocation_id"], chunk, carry=["chute_id"], distinct_on="invocation_id")
    pair = [F.col("prev_chute_id").alias("chute_id"), F.col("chute_id").alias("next_chute_id")]
    per_user = steps.where(F.col("prev_chute_id").isNotNull()).groupBy(*pair, "user_id").agg(F.count(F.lit(1)).alias("n"))
    counts = materialize(per_user.groupBy("chute_id", "next_chute_id").agg(F.sum("n").alias("transitions"), F.count(F.lit(1)).alias("users")))
    totals = counts.groupBy("chute_id").agg(F.sum("transitions").alias("_all"))
    return counts.join(totals, "chute_id").select(
        "chute_id", "next_chute_id", "transitions", "users", (F.col("transitions") / F.col("_all")).alias("share")
    )


def model_catalog_coverage(requests: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Per complete catalog snapshot: the distinct requests of the whole trace, how many of them go
    to a model that the snapshot names, and their share."""
    per_model = materialize(unique_requests(requests).groupBy("chute_id").agg(F.count(F.lit(1)).alias("n")))
    named = catalog_history(snapshots).select("snapshot_at", "chute_id").distinct().join(per_model, "chute_id")
    named = named.groupBy("snapshot_at").agg(F.sum("n").alias("named_requests"))
    every = per_model.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("requests"))
    out = snapshot_times(snapshots).select("snapshot_at").distinct().join(named, "snapshot_at", "left").join(F.broadcast(every))
    found = F.coalesce("named_requests", F.lit(0))
    return out.select("snapshot_at", "requests", found.alias("named_requests"), F.try_divide(found, F.col("requests")).alias("share"))


def trace_profile_by_group(
    requests: DataFrame, catalog: DataFrame, by: Sequence[str] = ("model_name", "user_id", "function_name")
) -> DataFrame:
    """For each column in `by` and each of its non-empty values: requests, the median gap between
    starts, median time to first token, median token counts and the peak minute's tokens.

    The per-model operators do the work: a grouping's value takes the place of the model id. Repeated
    requests are dropped once; what is stored for the groupings then needs no request ids. One pass counts
    the groups of all groupings, so the operators needn't count them again.
    """
    used = dict.fromkeys([*by, "started_at", "completed_at", "input_tokens", "output_tokens", "ttft"])
    named = materialize(attach_model_name(unique_requests(requests), catalog).select(*used))
    chunk_seconds = auto_chunk_seconds(named, "started_at")
    groups = F.inline(F.array(*[F.struct(F.lit(c).alias("grouping"), F.col(c).alias("chute_id")) for c in by]))
    sizes = named.select(groups).where(nonblank("chute_id")).groupBy("grouping", "chute_id").agg(F.count(F.lit(1)).alias("rows"))
    sizes = materialize(sizes)

    def profile(column: str) -> DataFrame:
        group = named.where(nonblank(column)).withColumn("chute_id", F.col(column))  # once for all measures
        size = sizes.where(F.col("grouping") == column).select("chute_id", "rows")
        kinds = "stack(3, 'ttft', ttft, 'input', CAST(input_tokens AS DOUBLE), 'output', CAST(output_tokens AS DOUBLE)) AS (kind, value)"
        values = group.withColumn("ttft", nan_to_null("ttft")).selectExpr("chute_id", kinds)
        gaps = inter_arrival(group, chunk_seconds, sizes=size).select("chute_id", F.lit("iat").alias("kind"), F.col("iat").alias("value"))
        measures = ("iat", "ttft", "input", "output")
        most = size.select("chute_id", F.explode(F.array(*[F.lit(m) for m in measures])).alias("kind"), "rows")  # fewer if some are null
        medians = quantiles(values.unionAll(gaps), ["chute_id", "kind"], "value", {"median": 0.5}, stored=True, sizes=most)
        of = lambda kind: F.max(F.when(F.col("kind") == kind, F.col("median"))).alias(f"median_{kind}")
        wide = medians.groupBy("chute_id").agg(*[of(m) for m in measures])
        peaks = peak_minute_tokens(group).select("chute_id", F.col("peak").alias("peak_tokens"))
        out = size.withColumnRenamed("rows", "requests").join(wide, "chute_id", "left").join(peaks, "chute_id", "left")
        return out.select(F.lit(column).alias("grouping"), F.col("chute_id").alias("group_value"), *out.columns[1:])

    return reduce(DataFrame.unionByName, [profile(c) for c in by])
