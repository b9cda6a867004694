"""Report jobs: each runs one analysis end to end over a trace, writes every table it produces
under an output folder (per-model tables partitioned by chute_id), and returns a manifest of
the written tables with their row counts, read back from storage.

Shared intermediates (de-duplicated requests, gaps) are checkpointed once per report so the
tables derived from them do not recompute the source.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.materialize import materialize
from ..operators import arrivals, clean, latency, overview, throughput, users
from ..sinks import stored_table


def _write_all(
    spark: SparkSession, out: str, tables: Sequence[tuple[str, Callable[[], DataFrame], Sequence[str]]]
) -> DataFrame:
    manifest = None
    for name, make, parts in tables:
        path = os.path.join(out, name)
        table = make()
        if parts:  # each value's rows meet in few tasks, and few files; a large value is split again
            table = table.hint("rebalance", *parts)
        w = table.write
        if parts:
            w = w.partitionBy(*parts)
        w.parquet(path)
        # The schema is given so an empty partitioned table (no data files) still reads back.
        row = spark.read.schema(table.schema).parquet(path).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table"), "rows", F.lit(path).alias("path")
        )
        manifest = row if manifest is None else manifest.unionByName(row)
    return manifest


def arrival_time_report(spark: SparkSession, requests: DataFrame, out: str, modes: Sequence[str] = ("model", "user")) -> DataFrame:
    """Inter-arrival job: gaps, their ECDF and summary, box statistics by hour and date, lag-one
    correlation, heat map and (with both modes) the mode comparison."""
    req = materialize(clean.unique_requests(requests))
    # The scans store their rows, so every table below reads them without another scan.
    model_gaps = arrivals.inter_arrival(req, with_next=True)
    user_gaps = arrivals.inter_arrival_per_user(req, with_next=True) if "user" in modes else None
    both = arrivals.both_modes(model_gaps, user_gaps) if user_gaps is not None else model_gaps.select(
        F.lit("model").alias("mode"), "chute_id", "iat"
    )
    pairs = arrivals.pairs_of_gaps(model_gaps, user_gaps)
    tables = [
        ("inter_arrival", lambda: model_gaps.drop("next_iat"), ["chute_id"]),
        ("iat_ecdf", lambda: arrivals.ecdf_of_gaps(both), []),
        ("iat_summary", lambda: arrivals.summary_of_gaps(both), []),
        ("iat_box_by_hour", lambda: arrivals.box_by_hour_of_gaps(model_gaps), []),
        ("iat_box_by_day", lambda: arrivals.box_by_day_of_gaps(model_gaps), []),
        ("iat_autocorrelation", lambda: arrivals.correlation_of_pairs(pairs), []),
        ("iat_heatmap", lambda: arrivals.heatmap_of_pairs(pairs), []),
    ]
    if user_gaps is not None:
        tables.append(("inter_arrival_per_user", lambda: user_gaps.drop("next_iat"), []))
        tables.append(("iat_mode_comparison", lambda: arrivals.mode_comparison_of_gaps(both), []))
    return _write_all(spark, out, tables)


def ttft_report(spark: SparkSession, requests: DataFrame, catalog: DataFrame, out: str) -> DataFrame:
    """Time-to-first-token job: bucket statistics, merged buckets and trimmed points, per model. Each drops
    repeated requests itself, which moves less than a stored copy of the trace."""
    req = requests.select("invocation_id", "chute_id", "input_tokens", "ttft")
    return _write_all(
        spark,
        out,
        [
            ("ttft_by_token_bucket", lambda: latency.ttft_by_token_bucket(req), ["chute_id"]),
            ("ttft_by_merged_bucket", lambda: latency.ttft_by_merged_bucket(req), ["chute_id"]),
            ("ttft_vs_tokens", lambda: latency.ttft_vs_tokens(req, catalog), ["chute_id"]),
        ],
    )


def latency_report(spark: SparkSession, requests: DataFrame, out: str) -> DataFrame:
    """Latency-versus-load job: per-request time per output token with moving load, and the
    ranges per model. Both tables read the rows that the scan for the moving load stored."""
    load = latency.moving_load(requests)
    return _write_all(
        spark,
        out,
        [
            ("moving_load", lambda: load, ["chute_id"]),
            ("latency_vs_load", lambda: latency.latency_vs_load(load), []),
        ],
    )


def throughput_report(spark: SparkSession, requests: DataFrame, out: str) -> DataFrame:
    """Throughput job over the whole trace: peak minutes, the active seconds of busy models, and
    minute and hour rollups, per model."""
    distinct = clean.unique_requests(requests)
    req = materialize(distinct.select("chute_id", "started_at", "completed_at", "input_tokens", "output_tokens", "ttft"))
    peaks = materialize(throughput.peak_minute_tokens(req))
    busy = peaks.where("kept").select("chute_id")
    return _write_all(
        spark,
        out,
        [
            ("peak_minute_tokens", lambda: peaks, []),
            ("active_timeline", lambda: throughput.active_timeline(req, busy=busy), ["chute_id"]),
            ("throughput_rollup", lambda: throughput.throughput_rollup(req, busy=busy), ["width"]),
        ],
    )


def overview_report(spark: SparkSession, requests: DataFrame, catalog: DataFrame, out: str, day_requests: DataFrame | None = None) -> DataFrame:
    """Overview job: column profile, numeric summary and ECDF, requests by hour, day and time
    span, and the top categories."""
    req = materialize(clean.unique_requests(requests))
    tables = [
        ("column_profile", lambda: overview.column_profile(req, catalog), []),
        ("numeric_summary", lambda: overview.numeric_summary(req), []),
        ("numeric_ecdf", lambda: overview.numeric_ecdf(req), []),
        ("requests_by_hour", lambda: overview.requests_by_hour(req), []),
        ("top_categories", lambda: overview.top_categories(req, catalog), []),
    ]
    if day_requests is not None:
        tables += [
            ("requests_by_day", lambda: overview.requests_by_day(req, day_requests), []),
            ("trace_time_span", lambda: overview.trace_time_span(req, day_requests), []),
        ]
    return _write_all(spark, out, tables)


def user_report(spark: SparkSession, requests: DataFrame, out: str, kept: str, force_recompute: bool = False) -> DataFrame:
    """User job: requests and models per user (stored under `kept` and reused unless forced), their
    distributions and rank curves."""
    per_user = stored_table(
        spark,
        kept,
        lambda: users.requests_per_user(requests).join(users.models_per_user(requests), on="user_id"),
        force_recompute,
    )
    return _write_all(
        spark,
        out,
        [
            ("requests_per_user_cdf", lambda: users.position_cdf(per_user.select("user_id", "requests"), "requests"), []),
            ("models_per_user_cdf", lambda: users.position_cdf(per_user.select("user_id", "models"), "models"), []),
            ("user_rank_curves", lambda: users.rank_curves_of(per_user), []),
        ],
    )
