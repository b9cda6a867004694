"""Latency analysis: time to first token against prompt length (per 1,000-token bucket, over
greedily merged buckets, and as trimmed points), and latency against the load a model carried
when each request arrived (moving request and token rates over the previous k requests). Also
predicts the time to first token from what is known on arrival.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.expr import nan_to_null, seconds_between
from ..functions.grouping import by_any_column
from ..functions.joins import join_dimension
from ..functions.materialize import materialize
from ..functions.sequence import auto_chunk_seconds, sequenced, time_chunk
from ..functions.stats import box_stats, quantiles
from .clean import of_large_groups, request_tpot, unique_requests


def ttft_rows(requests: DataFrame, min_rows: int = 1000) -> DataFrame:
    """One row per request with ttft (NaN is null) and input_tokens, for models with at least
    min_rows such rows. A selection of the requests, which isn't stored."""
    d = unique_requests(requests).withColumn("ttft", nan_to_null("ttft"))
    valid = d.where(F.col("ttft").isNotNull() & F.col("input_tokens").isNotNull()).select(
        "invocation_id", "chute_id", "input_tokens", "ttft"
    )
    return of_large_groups(valid, "chute_id", min_rows)


def _trim(rows: DataFrame, column: str, p: float = 99.9) -> DataFrame:
    thr = quantiles(rows, ["chute_id"], F.col(column).cast("double"), {"_thr": p / 100.0}).select("chute_id", "_thr")
    return join_dimension(rows, thr, ["chute_id"], how="inner").where(F.col(column) <= F.col("_thr")).drop("_thr")


@by_any_column
def ttft_by_token_bucket(requests: DataFrame, min_rows: int = 1000, bucket_size: int = 1000) -> DataFrame:
    """Per model and input bucket floor(input_tokens / bucket_size), after dropping ttft above
    the model's P99.9: count, mean, median and sample std of ttft."""
    rows = _trim(ttft_rows(requests, min_rows), "ttft").withColumn(
        "bucket", F.floor(F.col("input_tokens") / F.lit(bucket_size)).cast("long")
    )
    by = ["chute_id", "bucket"]
    moments = [F.avg("value").alias("mean"), F.stddev_samp("value").alias("_std")]
    out = quantiles(rows, by, "ttft", {"median": 0.5}, extra=moments).withColumnRenamed("n", "count")
    return out.select(*by, "count", "mean", "median", F.when(F.col("count") > 1, F.col("_std")).alias("std"))


@by_any_column
def ttft_percentiles_by_hour(requests: DataFrame) -> DataFrame:
    """Per model and UTC hour of day (pooled over days): the count of distinct requests with a
    ttft (NaN counts as missing) and the exact P50, P90 and P99 of their ttft, showing how a
    model's first-token latency follows the daily load cycle."""
    d = unique_requests(requests).withColumn("ttft", nan_to_null("ttft"))
    rows = d.where(F.col("ttft").isNotNull() & F.col("started_at").isNotNull()).select(
        "chute_id", F.hour("started_at").alias("hour"), "ttft"
    )
    by = ["chute_id", "hour"]
    out = quantiles(rows, by, "ttft", {"p50": 0.5, "p90": 0.9, "p99": 0.99})
    return out.select(*by, F.col("n").alias("requests"), "p50", "p90", "p99")


def merged_bucket_map(bucket_counts: DataFrame, min_count: int = 100) -> DataFrame:
    """Greedy merge of each model's non-empty buckets, walked upward: counts add up until the
    total reaches min_count, which closes a group and resets the total. A short remainder joins
    the last closed group (or stands alone if none closed). Rows: chute_id, bucket, grp.

    The fold sees one element per bucket of a model, never the requests.
    """
    folded = bucket_counts.groupBy("chute_id").agg(
        F.array_sort(F.collect_list(F.struct("bucket", "n"))).alias("_b")
    )
    fold = F.expr(
        f"""aggregate(_b, named_struct('t', CAST(0 AS BIGINT), 'g', 0, 'ids', CAST(array() AS ARRAY<INT>)),
            (acc, x) -> named_struct(
                't', IF(acc.t + x.n >= {min_count}, CAST(0 AS BIGINT), acc.t + x.n),
                'g', IF(acc.t + x.n >= {min_count}, acc.g + 1, acc.g),
                'ids', array_append(acc.ids, acc.g)))"""
    )
    folded = folded.withColumn("_f", fold)
    capped = F.expr("transform(_f.ids, i -> least(i, greatest(_f.g - 1, 0)))")
    return folded.select(
        "chute_id", F.inline(F.arrays_zip(F.col("_b.bucket").alias("bucket"), capped.alias("grp")))
    )


@by_any_column
def ttft_by_merged_bucket(
    requests: DataFrame, min_rows: int = 1000, min_count: int = 100, bucket_size: int = 1000
) -> DataFrame:
    """Per model, ttft statistics over input buckets greedily merged until each holds at least
    min_count requests, labelled '{first}K-{last+1}K'."""
    rows = _trim(ttft_rows(requests, min_rows), "ttft").withColumn(
        "bucket", F.floor(F.col("input_tokens") / F.lit(bucket_size)).cast("long")
    )
    counts = rows.groupBy("chute_id", "bucket").agg(F.count(F.lit(1)).alias("n"))
    mapping = merged_bucket_map(counts, min_count)
    unit = bucket_size // 1000
    labels = mapping.groupBy("chute_id", "grp").agg(F.min("bucket").alias("_lo"), F.max("bucket").alias("_hi"))
    labels = labels.withColumn(
        "label",
        F.format_string("%dK-%dK", F.col("_lo") * F.lit(unit), (F.col("_hi") + 1) * F.lit(unit)),
    )
    named = materialize(mapping.join(labels.select("chute_id", "grp", "label"), on=["chute_id", "grp"]))
    grouped = materialize(join_dimension(rows, named, ["chute_id", "bucket"], how="inner").select("chute_id", "label", "ttft"))
    by = ["chute_id", "label"]
    box = box_stats(grouped, by, "ttft")
    std = grouped.groupBy(*by).agg(F.stddev_pop("ttft").alias("std"))
    return box.join(std, on=by, how="inner").select(
        *by,
        F.col("n").alias("count"),
        "mean",
        "median",
        "std",
        "q1",
        "q3",
        "p10",
        "p90",
        "whisker_lo",
        "whisker_hi",
    )


def ttft_vs_tokens(requests: DataFrame, catalog: DataFrame, min_rows: int = 1000) -> DataFrame:
    """Per qualifying model, the (input_tokens, ttft) points left after dropping input_tokens
    above its P99.9 and then ttft above the P99.9 of what remains, with the model's point count
    and the mean and sample std of input tokens."""
    from .models import attach_model_name

    pts = _trim(_trim(ttft_rows(requests, min_rows), "input_tokens"), "ttft")
    per_model = pts.groupBy("chute_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("input_tokens").alias("mean_tokens"),
        F.stddev_samp("input_tokens").alias("std_tokens"),
    )
    named = attach_model_name(pts, catalog)
    return join_dimension(named, materialize(per_model), ["chute_id"], how="inner").select(
        "invocation_id", "chute_id", "model_name", "input_tokens", "ttft", "n", "mean_tokens", "std_tokens"
    )


@by_any_column
def moving_load(requests: DataFrame, k: int = 100, min_rows: int = 1000, chunk_seconds: int | None = None) -> DataFrame:
    """Per model over request_tpot rows in start order: for each request from position k on,
    the request rate k / span and token rate (tokens of the last k requests) / span, where span
    is the time since the request k positions earlier, floored at 1 ms. A window holding a null
    token count has a null token rate.

    Positions, running token sums and their values k requests earlier come from one time-chunked scan,
    whose rows are stored; reading the result again costs no second scan. The models' requests are counted
    once, both to choose models and to find those that the scan cuts into chunks.
    """
    d = unique_requests(requests).withColumn("_tok", F.col("input_tokens") + F.col("output_tokens"))
    rows = request_tpot(d, keep=["_tok"]).drop("duration", "output_tokens")
    sizes = materialize(rows.groupBy("chute_id").agg(F.count(F.lit(1)).alias("rows")))
    rows = of_large_groups(rows, "chute_id", min_rows, sizes)
    if chunk_seconds is None:
        chunk_seconds = auto_chunk_seconds(requests, "started_at")
    s = sequenced(
        rows,
        ["chute_id"],
        ["started_at", "invocation_id"],
        time_chunk("started_at", chunk_seconds),
        pos="_pos",
        total="_n",
        sums={
            "_stok": F.coalesce(F.col("_tok"), F.lit(0)),
            "_snull": F.when(F.col("_tok").isNull(), F.lit(1)).otherwise(F.lit(0)),
        },
        back=k,
        back_of=["started_at", "_stok", "_snull"],
        sizes=sizes,
    )
    span = F.greatest(seconds_between("started_at", "back_started_at"), F.lit(0.001))
    tok_sum = F.col("_stok") - F.col("back__stok")
    nulls = F.col("_snull") - F.col("back__snull")
    return s.where(F.col("_pos") > k).select(
        "invocation_id",
        "chute_id",
        "started_at",
        "ttft",
        "tpot",
        (F.lit(float(k)) / span).alias("request_rate"),
        F.when(nulls == 0, tok_sum / span).alias("token_rate"),
    )


def latency_vs_load(load: DataFrame) -> DataFrame:
    """Per model and (latency, load) pair in {tpot, ttft} x {request_rate, token_rate}, over rows
    with both values: n, and min, max and median of each side. Reads `load` several times, as `moving_load`
    returns it or stored: once for all but the medians, whose search then knows how many values there are."""
    long = load.selectExpr(
        "chute_id",
        "stack(4, 'tpot', 'request_rate', tpot, request_rate, 'tpot', 'token_rate', tpot, token_rate, "
        "'ttft', 'request_rate', ttft, request_rate, 'ttft', 'token_rate', ttft, token_rate) "
        "AS (latency, load, lat, ld)",
    ).where(F.col("lat").isNotNull() & F.col("ld").isNotNull())
    by = ["chute_id", "latency", "load"]
    ranges = long.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        F.min("lat").alias("latency_min"),
        F.max("lat").alias("latency_max"),
        F.min("ld").alias("load_min"),
        F.max("ld").alias("load_max"),
    )
    ranges = materialize(ranges)
    sides = long.selectExpr(*by, "stack(2, 'latency', lat, 'load', ld) AS (side, value)")
    sizes = ranges.selectExpr(*by, "explode(array('latency', 'load')) AS side", "n AS rows")
    stats = quantiles(sides, [*by, "side"], "value", {"median": 0.5}, stored=True, sizes=sizes)
    of = lambda side: F.max(F.when(F.col("side") == side, F.col("median"))).alias(f"{side}_median")
    medians = stats.groupBy(*by).agg(of("latency"), of("load"))
    columns = [f"{side}_{name}" for side in ("latency", "load") for name in ("min", "max", "median")]
    return ranges.join(medians, by).select(*by, "n", *columns)


def predict_ttft(requests: DataFrame, test_days: int = 7, steps: int = 2, weight: int = 50) -> DataFrame:
    """The time to first token of each request of the last `test_days` dates, predicted from earlier requests.

    The logarithm of the latency is the median of earlier requests with a prompt of about the same length
    (`steps` lengths per doubling; unknown and empty prompts are one length, and a length never seen takes
    the median of all), plus the median difference of the request's model from that. A model with n
    earlier requests counts n / (n + weight) of its difference, so rare and new models stay near the rest.
    Both medians are exact. Without any earlier request the prediction is null.
    """
    length = F.when(F.col("input_tokens") > 0, F.floor(F.log2("input_tokens") * steps)).otherwise(-1).cast("int")
    rows = unique_requests(requests.where((nan_to_null("ttft") > 0) & F.col("started_at").isNotNull())).select(
        "invocation_id", "chute_id", "started_at", "ttft", length.alias("length"), F.ln("ttft").alias("log")
    )
    rows = materialize(rows)
    last = rows.agg(F.to_date(F.max("started_at"))).first()[0]
    tested = F.to_date("started_at") > F.date_sub(F.lit(last), test_days)
    earlier = rows.where(~tested)
    middle = {"middle": 0.5}
    overall = quantiles(earlier.withColumn("all", F.lit(1)), ["all"], "log", middle).first()
    by_length = materialize(quantiles(earlier, ["length"], "log", middle).select("length", "middle"))
    usual = F.coalesce("middle", F.lit(overall["middle"] if overall else None).cast("double"))

    with_usual = lambda part: join_dimension(part, by_length, ["length"]).withColumn("usual", usual)
    apart = with_usual(earlier.where(F.col("chute_id").isNotNull())).withColumn("apart", F.col("log") - F.col("usual"))
    by_model = quantiles(apart, ["chute_id"], "apart", {"apart": 0.5})
    by_model = materialize(by_model.select("chute_id", (F.col("apart") * F.col("n") / (F.col("n") + weight)).alias("apart")))
    predicted = F.exp(F.col("usual") + F.coalesce("apart", F.lit(0.0))).alias("predicted")
    return join_dimension(with_usual(rows.where(tested)), by_model, ["chute_id"]).select("invocation_id", "chute_id", "started_at", "ttft", predicted)
