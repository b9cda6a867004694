"""Inter-arrival analysis: gaps between consecutive request starts per model, per model and
user, or per user; their distributions, summaries, box statistics by hour and date, lag-one
correlation and the gap-against-next-gap heat map.

Gaps come from `sequenced` scans in time order, cut into time chunks sized so that even a model
holding a third of the trace has bounded chunks (`auto_chunk_seconds`, or a fixed width), so the
busiest model's history is spread over many tasks; de-duplication of request ids shares the
scan's single shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.expr import nonblank, seconds_between
from ..functions.grouping import by_any_column
from ..functions.materialize import materialize
from ..functions.sequence import auto_chunk_seconds, sequenced, time_chunk
from ..functions.stats import box_stats, correlation, ecdf, quantiles

MIN_GAP = 0.001


def _ids(requests: DataFrame) -> list[str]:
    return [c for c in requests.columns if c == "invocation_id"]


def _gaps(
    requests: DataFrame,
    by: list[str],
    chunk_seconds: int | None,
    floor: float | None,
    with_next: bool = False,
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Rows with a previous request in their group, with `iat` in seconds and, if asked for, `next_iat`,
    the gap to the next request (null for the last). Requests without ids are taken to be distinct."""
    ids = _ids(requests)
    rows = requests.select(*by, *ids, "started_at").where(F.col("started_at").isNotNull())
    if chunk_seconds is None:
        chunk_seconds = auto_chunk_seconds(rows, "started_at")
    s = sequenced(
        rows,
        by,
        ["started_at", *ids],
        time_chunk("started_at", chunk_seconds),
        carry=["started_at"],
        distinct_on=ids[0] if ids else None,
        following=with_next,
        sizes=sizes,
    )
    at_least = lambda gap: gap if floor is None else F.greatest(gap, F.lit(floor))
    s = s.where(F.col("prev_started_at").isNotNull())
    if with_next:
        following = at_least(seconds_between("next_started_at", "started_at"))
        s = s.withColumn("next_iat", F.when(F.col("next_started_at").isNotNull(), following)).drop("next_started_at")
    return (
        s.withColumn("iat", at_least(seconds_between("started_at", "prev_started_at")))
        .withColumn("hour", F.hour("started_at"))
        .withColumn("date", F.to_date("started_at"))
        .drop("prev_started_at", "_pos", "_total")
    )


@by_any_column
def inter_arrival(
    requests: DataFrame, chunk_seconds: int | None = None, with_next: bool = False, sizes: DataFrame | None = None
) -> DataFrame:
    """Per model, seconds since the previous request start (ties by invocation_id), floored at
    1 ms; the first request of a model has no row. hour and date are the later request's.
    `sizes`, the `rows` of each chute_id if they were counted before, saves counting them again."""
    g = _gaps(requests, ["chute_id"], chunk_seconds, MIN_GAP, with_next, sizes)
    extra = ["next_iat"] if with_next else []
    return g.select("chute_id", *_ids(g), "started_at", "iat", "hour", "date", *extra)


@by_any_column
def inter_arrival_per_user(requests: DataFrame, chunk_seconds: int | None = None, with_next: bool = False) -> DataFrame:
    """As inter_arrival within each (model, user); null and empty users are left out."""
    g = _gaps(requests.where(nonblank("user_id")), ["chute_id", "user_id"], chunk_seconds, MIN_GAP, with_next)
    extra = ["next_iat"] if with_next else []
    return g.select("chute_id", "user_id", "invocation_id", "started_at", "iat", "hour", "date", *extra)


def both_modes(model_gaps: DataFrame, user_gaps: DataFrame) -> DataFrame:
    """Gaps of both modes in one table: mode 'model' and mode 'user', with chute_id and iat."""
    m = model_gaps.select(F.lit("model").alias("mode"), "chute_id", "iat")
    u = user_gaps.select(F.lit("user").alias("mode"), "chute_id", "iat")
    return m.unionByName(u)


def gaps_both_modes(requests: DataFrame, chunk_seconds: int | None = None) -> DataFrame:
    """both_modes of inter_arrival and inter_arrival_per_user."""
    return both_modes(inter_arrival(requests, chunk_seconds), inter_arrival_per_user(requests, chunk_seconds))


@by_any_column
def iat_ecdf(requests: DataFrame, chunk_seconds: int | None = None) -> DataFrame:
    """Frequency and ECDF of gaps rounded half-to-even to 6 decimals, per mode and model."""
    return ecdf_of_gaps(gaps_both_modes(requests, chunk_seconds))


def ecdf_of_gaps(gaps: DataFrame) -> DataFrame:
    """iat_ecdf over a both_modes table."""
    g = gaps.withColumn("iat", F.bround("iat", 6))
    e = ecdf(g, ["mode", "chute_id"], "iat", name="iat")
    return e.select("mode", "chute_id", "iat", "n", "cdf")


@by_any_column
def iat_summary(requests: DataFrame, chunk_seconds: int | None = None) -> DataFrame:
    """Per mode and model over gaps rounded to 6 decimals: count, mean, lower median,
    population and sample std, min, max and interpolated quartiles."""
    return summary_of_gaps(gaps_both_modes(requests, chunk_seconds))


def summary_of_gaps(gaps: DataFrame) -> DataFrame:
    """iat_summary over a both_modes table."""
    g = gaps.withColumn("iat", F.bround("iat", 6))
    by = ["mode", "chute_id"]
    moments = [
        F.avg("value").alias("mean"),
        F.stddev_pop("value").alias("std_pop"),
        F.stddev_samp("value").alias("std_samp"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    ]
    qs = {"q1": 0.25, "median": 0.5, "q3": 0.75}
    out = quantiles(g, by, "iat", qs, lower_median="median_lower", extra=moments).withColumnRenamed("n", "n_gaps")
    return out.select(
        *by,
        "n_gaps",
        "mean",
        "median_lower",
        "std_pop",
        F.when(F.col("n_gaps") >= 2, F.col("std_samp")).alias("std_samp"),
        "min",
        "max",
        "q1",
        "median",
        "q3",
    )


@by_any_column
def iat_box_by_hour(requests: DataFrame, chunk_seconds: int | None = None) -> DataFrame:
    """P10/P90 box statistics of per-model gaps for each hour of day, with the model's number
    of hours with data."""
    return box_by_hour_of_gaps(inter_arrival(requests, chunk_seconds))


def box_by_hour_of_gaps(model_gaps: DataFrame) -> DataFrame:
    """iat_box_by_hour over inter_arrival rows."""
    box = box_stats(model_gaps, ["chute_id", "hour"], "iat")
    hours = F.count(F.lit(1)).over(Window.partitionBy("chute_id")).cast("int")
    return box.withColumn("hours_with_data", hours)


@by_any_column
def iat_box_by_day(requests: DataFrame, chunk_seconds: int | None = None) -> DataFrame:
    """P10/P90 box statistics of per-model gaps for each date, with the model's number of
    dates and its first and last date."""
    return box_by_day_of_gaps(inter_arrival(requests, chunk_seconds))


def box_by_day_of_gaps(model_gaps: DataFrame) -> DataFrame:
    """iat_box_by_day over inter_arrival rows."""
    box = box_stats(model_gaps, ["chute_id", "date"], "iat")
    w = Window.partitionBy("chute_id")
    return (
        box.withColumn("days_with_data", F.count(F.lit(1)).over(w).cast("int"))
        .withColumn("first_date", F.min("date").over(w))
        .withColumn("last_date", F.max("date").over(w))
    )


def _pairs(gaps: DataFrame, mode: str) -> DataFrame:
    return gaps.where(F.col("next_iat").isNotNull()).select(
        F.lit(mode).alias("mode"), "chute_id", "invocation_id", F.col("iat").alias("current_iat"), "next_iat"
    )


@by_any_column
def iat_pairs(requests: DataFrame, chunk_seconds: int | None = None, modes: tuple[str, ...] = ("model", "user")) -> DataFrame:
    """Each gap with the one that follows it, per model (mode 'model') or within one model and
    user (mode 'user', never across users). Keyed by the later request of the current gap."""
    model_gaps = inter_arrival(requests, chunk_seconds, with_next=True) if "model" in modes else None
    user_gaps = inter_arrival_per_user(requests, chunk_seconds, with_next=True) if "user" in modes else None
    return pairs_of_gaps(model_gaps, user_gaps)


def pairs_of_gaps(model_gaps: DataFrame | None, user_gaps: DataFrame | None) -> DataFrame:
    """iat_pairs over gap tables made with with_next=True (either may be None to skip a mode)."""
    parts = []
    if model_gaps is not None:
        parts.append(_pairs(model_gaps, "model"))
    if user_gaps is not None:
        parts.append(_pairs(user_gaps, "user"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


@by_any_column
def iat_autocorrelation(requests: DataFrame, chunk_seconds: int | None = None) -> DataFrame:
    """Per mode and model over gap pairs: Pearson, Spearman with its two-sided p-value, and the
    mean and population std of each side.

    The pairs feed the rank joins and the rank counts; each reads the scans' stored rows.
    """
    return correlation_of_pairs(iat_pairs(requests, chunk_seconds))


def correlation_of_pairs(pairs: DataFrame) -> DataFrame:
    """iat_autocorrelation over iat_pairs rows."""
    by = ["mode", "chute_id"]
    moments = [
        F.avg("current_iat").alias("mean_current"),
        F.stddev_pop("current_iat").alias("std_current"),
        F.avg("next_iat").alias("mean_next"),
        F.stddev_pop("next_iat").alias("std_next"),
    ]
    return correlation(pairs, by, "current_iat", "next_iat", spearman_p=True, extra=moments).select(
        *by,
        F.col("n").alias("n_pairs"),
        "pearson",
        "spearman",
        "spearman_p",
        "mean_current",
        "std_current",
        "mean_next",
        "std_next",
    )


def heatmap_correlation(pairs: DataFrame) -> DataFrame:
    """Per model, the correlation of each gap with the next over the mode 'model' rows of iat_pairs,
    both clamped like the heat map's axes, in seconds."""
    clamped = lambda c: F.least(F.greatest(F.col(c), F.lit(0.001)), F.lit(10000.0)).alias(c)
    shown = materialize(pairs.where("mode = 'model'").select("chute_id", clamped("current_iat"), clamped("next_iat")))
    out = correlation(shown, ["chute_id"], "current_iat", "next_iat", spearman_p=True)
    return out.select("chute_id", F.col("n").alias("n_pairs"), "pearson", "spearman", "spearman_p")


@by_any_column
def iat_heatmap(requests: DataFrame, chunk_seconds: int | None = None, bins: int = 50) -> DataFrame:
    """Share of model-mode gap pairs in each cell of a bins x bins grid of log10 milliseconds of
    the gap against the next gap (each clamped to [1 ms, 10000 s]); non-empty cells only."""
    return heatmap_of_pairs(iat_pairs(requests, chunk_seconds, modes=("model",)), bins)


def heatmap_of_pairs(pairs: DataFrame, bins: int = 50) -> DataFrame:
    """iat_heatmap over the mode 'model' rows of iat_pairs."""
    pairs = pairs.where(F.col("mode") == "model")

    def logms(c: str) -> F.Column:
        clamped = F.least(F.greatest(F.col(c), F.lit(0.001)), F.lit(10000.0))
        return F.log10(clamped * F.lit(1000.0) + F.lit(1e-6))

    pts = pairs.select("chute_id", logms("current_iat").alias("x"), logms("next_iat").alias("y"))
    rng = pts.groupBy("chute_id").agg(
        F.min("x").alias("_xmn"), F.max("x").alias("_xmx"), F.min("y").alias("_ymn"), F.max("y").alias("_ymx"),
        F.count(F.lit(1)).alias("_pairs"),
    )
    for a in ("x", "y"):
        same = F.col(f"_{a}mn") == F.col(f"_{a}mx")
        rng = rng.withColumn(f"_{a}lo", F.when(same, F.col(f"_{a}mn") - 0.5).otherwise(F.col(f"_{a}mn"))).withColumn(
            f"_{a}hi", F.when(same, F.col(f"_{a}mx") + 0.5).otherwise(F.col(f"_{a}mx"))
        )
    from ..functions.stats import bin_index

    cells = (
        pts.join(rng, on="chute_id", how="inner")
        .withColumn("x_bin", bin_index(F.col("x"), F.col("_xlo"), F.col("_xhi"), bins))
        .withColumn("y_bin", bin_index(F.col("y"), F.col("_ylo"), F.col("_yhi"), bins))
        .groupBy("chute_id", "x_bin", "y_bin", "_xlo", "_xhi", "_ylo", "_yhi", "_pairs")
        .agg(F.count(F.lit(1)).alias("n"))
    )

    def edge(lo: str, hi: str, b: F.Column) -> F.Column:
        return F.when(b == bins, F.col(hi)).otherwise(F.col(lo) + (F.col(hi) - F.col(lo)) / F.lit(float(bins)) * b)

    return cells.select(
        "chute_id",
        "x_bin",
        "y_bin",
        edge("_xlo", "_xhi", F.col("x_bin")).alias("x_lo"),
        edge("_xlo", "_xhi", F.col("x_bin") + 1).alias("x_hi"),
        edge("_ylo", "_yhi", F.col("y_bin")).alias("y_lo"),
        edge("_ylo", "_yhi", F.col("y_bin") + 1).alias("y_hi"),
        "n",
        (F.col("n") / F.col("_pairs")).alias("p"),
    )


@by_any_column
def iat_mode_comparison(requests: DataFrame, chunk_seconds: int | None = None) -> DataFrame:
    """Per model, P10/P90 box statistics of gaps across all users beside gaps within each
    user; only models with gaps in both modes appear."""
    return mode_comparison_of_gaps(gaps_both_modes(requests, chunk_seconds))


def mode_comparison_of_gaps(gaps: DataFrame) -> DataFrame:
    """iat_mode_comparison over a both_modes table."""
    box = box_stats(gaps, ["chute_id", "mode"], "iat")
    modes = F.count(F.lit(1)).over(Window.partitionBy("chute_id"))
    return box.withColumn("_modes", modes).where(F.col("_modes") == 2).drop("_modes")


# Per-user gaps across all models --------------------------------------------------------------


def user_gaps(requests: DataFrame, chunk_seconds: int | None = None, min_gaps: int = 2) -> DataFrame:
    """Per user across models, unfloored seconds between consecutive starts, for users with at
    least `min_gaps` gaps. Rows: user_id, invocation_id, iat."""
    g = _gaps(requests.where(nonblank("user_id")), ["user_id"], chunk_seconds, None)
    counts = g.groupBy("user_id").agg(F.count(F.lit(1)).alias("_g")).where(F.col("_g") >= min_gaps)
    return g.join(counts.select("user_id"), on="user_id", how="left_semi").select("user_id", "invocation_id", "iat")


USER_MEASURES = ["mean", "median", "p10", "p25", "p75", "p90"]


def user_iat_stats(requests: DataFrame, chunk_seconds: int | None = None) -> DataFrame:
    """Per user with at least two gaps: count, mean, median, P10, P25, P75 and P90 of gaps."""
    g = user_gaps(requests, chunk_seconds)
    qs = {"median": 0.5, "p10": 0.1, "p25": 0.25, "p75": 0.75, "p90": 0.9}
    out = quantiles(g, ["user_id"], "iat", qs, extra=[F.avg("value").alias("mean")])
    return out.select("user_id", F.col("n").alias("count"), *USER_MEASURES)


def user_iat_ecdf(requests: DataFrame, chunk_seconds: int | None = None) -> DataFrame:
    """For each user with at least two gaps, the frequency and ECDF of its gaps."""
    g = user_gaps(requests, chunk_seconds)
    return ecdf(g, ["user_id"], "iat", name="iat").select("user_id", "iat", "n", "cdf")


def _measures(stats: DataFrame) -> DataFrame:
    stacked = ", ".join(f"'{m}', `{m}`" for m in USER_MEASURES)
    return stats.selectExpr("user_id", f"stack({len(USER_MEASURES)}, {stacked}) as (measure, value)")


def user_iat_stats_box(requests: DataFrame, chunk_seconds: int | None = None) -> DataFrame:
    """Across users, Tukey box statistics of each per-user gap statistic."""
    long = _measures(user_iat_stats(requests, chunk_seconds))
    return box_stats(long, ["measure"], "value", fences="tukey")


def user_iat_stats_ecdf(requests: DataFrame, chunk_seconds: int | None = None) -> DataFrame:
    """Across users, the ECDF of each per-user gap statistic."""
    long = _measures(user_iat_stats(requests, chunk_seconds))
    return ecdf(long, ["measure"], "value").select("measure", "value", "n", "cdf")
