"""Ready-made jobs: each reads the tables of one source folder and returns its result table.

Every function takes (spark, source_dir), where source_dir holds the Parquet tables
`invocations`, `day_requests`, `catalog_snapshots` and `trace_files`. Jobs that must also write
datasets write them under the session's shared folder (see `tracelens.session.run_dir`).
"""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import sinks, streaming
from ..functions.joins import join_dimension
from ..functions.materialize import materialize
from ..functions.versions import latest_version, read_latest, write_version
from ..operators import approx, arrivals, capacity, clean, comparison, diversity, habits, latency, models, overview, summaries, throughput, tokens, users, workload
from . import reports
from ..session import ensure_utc, kept_dir, run_dir, stream_dir
from ..sources import catalog as cat
from ..sources import exports
from ..sources.tables import (
    read_catalog_snapshots,
    read_day_requests,
    read_invocations,
    read_table,
    read_trace_files,
    stored_order,
    table_path,
)
from ..streaming import sessions


def _inv(spark: SparkSession, source_dir: str) -> DataFrame:
    ensure_utc(spark)
    return read_invocations(spark, source_dir)


def _catalog(spark: SparkSession, source_dir: str) -> DataFrame:
    return cat.read_model_catalog(read_catalog_snapshots(spark, source_dir))


# Catalog ------------------------------------------------------------------------------------


def read_model_catalog(spark: SparkSession, source_dir: str) -> DataFrame:
    ensure_utc(spark)
    return _catalog(spark, source_dir)


def catalog_history(spark: SparkSession, source_dir: str) -> DataFrame:
    ensure_utc(spark)
    return cat.catalog_history(read_catalog_snapshots(spark, source_dir))


def unique_short_names(spark: SparkSession, source_dir: str) -> DataFrame:
    ensure_utc(spark)
    return models.unique_short_names(_catalog(spark, source_dir))


def attach_model_name(spark: SparkSession, source_dir: str) -> DataFrame:
    return models.attach_model_name(_inv(spark, source_dir), _catalog(spark, source_dir))


def unmapped_model_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    return models.unmapped_model_ids(_inv(spark, source_dir), _catalog(spark, source_dir))


# Models -------------------------------------------------------------------------------------


def model_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    return models.model_stats(_inv(spark, source_dir), _catalog(spark, source_dir))


def top_models(spark: SparkSession, source_dir: str) -> DataFrame:
    return models.top_models(model_stats(spark, source_dir))


def classification_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return models.classification_summary(models.classify_models(_inv(spark, source_dir)))


def size_tiers(spark: SparkSession, source_dir: str) -> DataFrame:
    return models.size_tiers(_inv(spark, source_dir))


# Row preparation ----------------------------------------------------------------------------


def derive_duration(spark: SparkSession, source_dir: str) -> DataFrame:
    return clean.derive_duration(_inv(spark, source_dir))


def backfill_tps(spark: SparkSession, source_dir: str) -> DataFrame:
    ensure_utc(spark)
    return clean.backfill_tps(read_day_requests(spark, source_dir))


def filter_valid(spark: SparkSession, source_dir: str) -> DataFrame:
    return clean.filter_valid(_inv(spark, source_dir))


def trim_outliers(spark: SparkSession, source_dir: str) -> DataFrame:
    return clean.trim_outliers(clean.unique_requests(_inv(spark, source_dir)))


def request_tpot(spark: SparkSession, source_dir: str) -> DataFrame:
    return clean.request_tpot(clean.unique_requests(_inv(spark, source_dir)))


def phase_intervals(spark: SparkSession, source_dir: str) -> DataFrame:
    return clean.phase_intervals(clean.unique_requests(_inv(spark, source_dir)))


# Inter-arrival ------------------------------------------------------------------------------


def inter_arrival(spark: SparkSession, source_dir: str) -> DataFrame:
    return arrivals.inter_arrival(_inv(spark, source_dir))


def inter_arrival_per_user(spark: SparkSession, source_dir: str) -> DataFrame:
    return arrivals.inter_arrival_per_user(_inv(spark, source_dir))


def iat_ecdf(spark: SparkSession, source_dir: str) -> DataFrame:
    return arrivals.iat_ecdf(_inv(spark, source_dir))


def iat_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return arrivals.iat_summary(_inv(spark, source_dir))


def iat_box_by_hour(spark: SparkSession, source_dir: str) -> DataFrame:
    return arrivals.iat_box_by_hour(_inv(spark, source_dir))


def iat_box_by_day(spark: SparkSession, source_dir: str) -> DataFrame:
    return arrivals.iat_box_by_day(_inv(spark, source_dir))


def iat_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    return arrivals.iat_pairs(_inv(spark, source_dir))


def iat_autocorrelation(spark: SparkSession, source_dir: str) -> DataFrame:
    return arrivals.iat_autocorrelation(_inv(spark, source_dir))


def iat_heatmap(spark: SparkSession, source_dir: str) -> DataFrame:
    return arrivals.iat_heatmap(_inv(spark, source_dir))


def iat_mode_comparison(spark: SparkSession, source_dir: str) -> DataFrame:
    return arrivals.iat_mode_comparison(_inv(spark, source_dir))


def user_iat_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    return arrivals.user_iat_stats(_inv(spark, source_dir))


def user_iat_ecdf(spark: SparkSession, source_dir: str) -> DataFrame:
    return arrivals.user_iat_ecdf(_inv(spark, source_dir))


def user_iat_stats_box(spark: SparkSession, source_dir: str) -> DataFrame:
    return arrivals.user_iat_stats_box(_inv(spark, source_dir))


def user_iat_stats_ecdf(spark: SparkSession, source_dir: str) -> DataFrame:
    return arrivals.user_iat_stats_ecdf(_inv(spark, source_dir))


# Overview -----------------------------------------------------------------------------------


def column_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return overview.column_profile(_inv(spark, source_dir), _catalog(spark, source_dir))


def numeric_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return overview.numeric_summary(_inv(spark, source_dir))


def numeric_ecdf(spark: SparkSession, source_dir: str) -> DataFrame:
    return overview.numeric_ecdf(_inv(spark, source_dir))


def requests_by_hour(spark: SparkSession, source_dir: str) -> DataFrame:
    return overview.requests_by_hour(_inv(spark, source_dir))


def requests_by_day(spark: SparkSession, source_dir: str) -> DataFrame:
    return overview.requests_by_day(_inv(spark, source_dir), read_day_requests(spark, source_dir))


def trace_time_span(spark: SparkSession, source_dir: str) -> DataFrame:
    return overview.trace_time_span(_inv(spark, source_dir), read_day_requests(spark, source_dir))


def top_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    return overview.top_categories(_inv(spark, source_dir), _catalog(spark, source_dir))


# Tokens -------------------------------------------------------------------------------------


def token_ecdf(spark: SparkSession, source_dir: str) -> DataFrame:
    return tokens.token_ecdf(_inv(spark, source_dir))


def token_ratio_ecdf(spark: SparkSession, source_dir: str) -> DataFrame:
    return tokens.token_ratio_ecdf(_inv(spark, source_dir))


def io_length_correlation(spark: SparkSession, source_dir: str) -> DataFrame:
    return tokens.io_length_correlation(_inv(spark, source_dir))


# Users --------------------------------------------------------------------------------------


def requests_per_user(spark: SparkSession, source_dir: str) -> DataFrame:
    return users.requests_per_user(_inv(spark, source_dir))


def models_per_user(spark: SparkSession, source_dir: str) -> DataFrame:
    return users.models_per_user(_inv(spark, source_dir))


def requests_per_user_cdf(spark: SparkSession, source_dir: str) -> DataFrame:
    return users.requests_per_user_cdf(_inv(spark, source_dir))


def models_per_user_cdf(spark: SparkSession, source_dir: str) -> DataFrame:
    return users.models_per_user_cdf(_inv(spark, source_dir))


def user_rank_curves(spark: SparkSession, source_dir: str) -> DataFrame:
    return users.user_rank_curves(_inv(spark, source_dir))


def user_sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    return users.user_sessions(_inv(spark, source_dir))


def user_access_timeline(spark: SparkSession, source_dir: str) -> DataFrame:
    return users.user_access_timeline(_inv(spark, source_dir))


def model_access_timeline(spark: SparkSession, source_dir: str) -> DataFrame:
    return users.model_access_timeline(_inv(spark, source_dir))


# Diversity ----------------------------------------------------------------------------------


def _blocks(spark: SparkSession, source_dir: str) -> DataFrame:
    return diversity.model_diversity(stored_order(_inv(spark, source_dir)))


def model_diversity(spark: SparkSession, source_dir: str) -> DataFrame:
    return _blocks(spark, source_dir)


def diversity_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return diversity.diversity_summary(_blocks(spark, source_dir))


def diversity_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    return diversity.diversity_histogram(_blocks(spark, source_dir))


def diversity_ecdf(spark: SparkSession, source_dir: str) -> DataFrame:
    return diversity.diversity_ecdf(_blocks(spark, source_dir))


def diversity_top_users(spark: SparkSession, source_dir: str) -> DataFrame:
    return diversity.diversity_top_users(_blocks(spark, source_dir))


# Latency ------------------------------------------------------------------------------------


def ttft_by_token_bucket(spark: SparkSession, source_dir: str) -> DataFrame:
    return latency.ttft_by_token_bucket(_inv(spark, source_dir))


def ttft_by_merged_bucket(spark: SparkSession, source_dir: str) -> DataFrame:
    return latency.ttft_by_merged_bucket(_inv(spark, source_dir))


def ttft_vs_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    return latency.ttft_vs_tokens(_inv(spark, source_dir), _catalog(spark, source_dir))


def ttft_percentiles_by_hour(spark: SparkSession, source_dir: str) -> DataFrame:
    return latency.ttft_percentiles_by_hour(_inv(spark, source_dir))


def moving_load(spark: SparkSession, source_dir: str) -> DataFrame:
    return latency.moving_load(_inv(spark, source_dir))


def latency_vs_load(spark: SparkSession, source_dir: str) -> DataFrame:
    return latency.latency_vs_load(latency.moving_load(_inv(spark, source_dir)))


# Throughput ---------------------------------------------------------------------------------

# The timeline job reports ten minutes of the one-day window that both traces share.
TIMELINE_RANGE = ("2025-03-15 12:00:00", "2025-03-15 12:10:00")


def binned_throughput(spark: SparkSession, source_dir: str) -> DataFrame:
    return throughput.binned_throughput(_inv(spark, source_dir))


def peak_minute_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    return throughput.peak_minute_tokens(_inv(spark, source_dir))


def throughput_timeline(spark: SparkSession, source_dir: str) -> DataFrame:
    return throughput.throughput_timeline(_inv(spark, source_dir), *TIMELINE_RANGE)


def throughput_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    return throughput.throughput_rollup(_inv(spark, source_dir))


# Exported files -----------------------------------------------------------------------------


def export_file_status(spark: SparkSession, source_dir: str) -> DataFrame:
    return exports.export_file_status(read_trace_files(spark, source_dir))


def ingest_trace_exports(spark: SparkSession, source_dir: str) -> DataFrame:
    """Writes the normalised request table as Parquet under the shared folder and returns it
    as stored. Rejected files are skipped and listed, with the reason, in a table beside it."""
    ensure_utc(spark)
    base, lines = run_dir(spark, "ingest_trace_exports"), read_trace_files(spark, source_dir)
    out = os.path.join(base, "requests")
    exports.export_file_status(lines).where(~F.col("ok")).write.parquet(os.path.join(base, "rejected_files"))
    exports.ingest_trace_exports(lines).write.parquet(out)
    return spark.read.parquet(out)


def convert_exports_to_parquet(spark: SparkSession, source_dir: str) -> DataFrame:
    ensure_utc(spark)
    return exports.convert_exports_to_parquet(read_trace_files(spark, source_dir), run_dir(spark, "convert_exports"))


# Jobs that write datasets -------------------------------------------------------------------


def clean_invocations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validates the trace and writes clean rows and quarantined rows as two tables (with a
    per-problem count table); returns both as stored."""
    base = run_dir(spark, "clean_invocations")
    checked = materialize(clean.clean_invocations(_inv(spark, source_dir)))
    checked.where(F.col("problem").isNull()).write.parquet(os.path.join(base, "clean"))
    checked.where(F.col("problem").isNotNull()).write.parquet(os.path.join(base, "quarantine"))
    checked.groupBy("problem").agg(F.count(F.lit(1)).alias("rows")).write.parquet(
        os.path.join(base, "problem_counts")
    )
    return spark.read.parquet(os.path.join(base, "clean")).unionByName(
        spark.read.parquet(os.path.join(base, "quarantine"))
    )


def split_by_model(spark: SparkSession, source_dir: str) -> DataFrame:
    stored = stored_order(_inv(spark, source_dir))
    return sinks.split_by_model(stored, os.path.join(run_dir(spark, "split_by_model"), "by_model"))


def split_by_user(spark: SparkSession, source_dir: str) -> DataFrame:
    stored = stored_order(_inv(spark, source_dir))
    return sinks.split_by_user(stored, os.path.join(run_dir(spark, "split_by_user"), "by_user"))


def head_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    out = sinks.head_rows(stored_order(_inv(spark, source_dir)), 1000)
    return out.select("pos", *models.TRACE_COLUMNS)


def relabel_model_traces(spark: SparkSession, source_dir: str) -> DataFrame:
    """Labels each model id and writes each model's trace under its label."""
    inv = _inv(spark, source_dir)
    labels = materialize(models.relabel_model_traces(inv, _catalog(spark, source_dir)))
    traces = join_dimension(inv, labels.select("chute_id", "label"), ["chute_id"], how="inner")
    sinks.write_groups(traces, "label", os.path.join(run_dir(spark, "relabel_model_traces"), "by_label"))
    return labels


def replace_model_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    out = os.path.join(run_dir(spark, "replace_model_ids"), "trace")
    models.replace_model_ids(_inv(spark, source_dir), _catalog(spark, source_dir)).write.parquet(out)
    return spark.read.parquet(out)


def classify_models(spark: SparkSession, source_dir: str) -> DataFrame:
    """Classifies models and writes the rows of non-chat models to one dataset per label."""
    inv = _inv(spark, source_dir)
    classes = materialize(models.classify_models(inv))
    non_chat = classes.where(~F.col("is_chat")).select("chute_id", F.coalesce("label", F.lit("unlabelled")).alias("label"))
    rows = clean.unique_requests(inv).join(non_chat, on="chute_id", how="inner")
    sinks.write_groups(rows, "label", os.path.join(run_dir(spark, "classify_models"), "non_chat"))
    return classes


def top_traces(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 busiest models and users, with the trace rows of each selection written out."""
    inv = _inv(spark, source_dir)
    chosen = materialize(users.top_traces(inv, 20))
    base = run_dir(spark, "top_traces")
    for by in ("model", "user"):
        users.restrict_to_entities(inv, chosen, by).write.parquet(os.path.join(base, by))
    return chosen


def model_stats_report(spark: SparkSession, source_dir: str, force_recompute: bool = False) -> DataFrame:
    """Per-model statistics stored once per state of the input files and reused on later runs;
    returns the top 20 models by tokens from the stored table."""
    path = kept_dir(spark, "model_stats", table_path(source_dir, "invocations"), table_path(source_dir, "catalog_snapshots"))
    stored = sinks.stored_table(spark, path, lambda: model_stats(spark, source_dir), force_recompute)
    return models.top_models(stored, "tokens", 20)


def catalog_name_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """The slowly changing name dimension, kept as a table per source folder. Each run merges the
    snapshots that arrived since the last one, late ones too; without any, it returns the table as stored."""
    root = stream_dir(spark, "catalog_name_history", source_dir)
    lists = os.path.join(root, "snapshots")  # the snapshots merged into each version of the table
    new = materialize(catalog_history(spark, source_dir))
    stored = latest_version(spark, root)
    listed = latest_version(spark, lists, before=stored[0] + 1) if stored else None
    merged = new.select("snapshot_at").distinct()
    if listed:
        before = spark.read.parquet(listed[1])
        new = new.join(before, "snapshot_at", "left_anti")
        if new.isEmpty():
            return read_latest(spark, root)
        merged = before.union(new.select("snapshot_at").distinct())
        history = cat.add_snapshots(spark.read.parquet(stored[1]), before, new)
    else:
        history = cat.catalog_name_history(new)
    version = stored[0] + 1 if stored else 0
    write_version(merged, lists, version)  # first, so that no version of the table lacks its list
    write_version(history, root, version)
    return read_latest(spark, root)


# Approximate aggregates and streams ---------------------------------------------------------


def approx_users_per_model_day(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx.approx_users_per_model_day(_inv(spark, source_dir))


def approx_ttft_percentiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx.approx_ttft_percentiles(_inv(spark, source_dir))


def streaming_model_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    ensure_utc(spark)
    return streaming.streaming_model_stats(
        spark, table_path(source_dir, "invocations"), stream_dir(spark, "streaming_model_stats", source_dir)
    )


def streaming_minute_load(spark: SparkSession, source_dir: str) -> DataFrame:
    ensure_utc(spark)
    return streaming.streaming_minute_load(
        spark, table_path(source_dir, "invocations"), stream_dir(spark, "streaming_minute_load", source_dir)
    )


# Reports ------------------------------------------------------------------------------------


def arrival_time_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.arrival_time_report(spark, _inv(spark, source_dir), run_dir(spark, "arrival_time_report"))


def ttft_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.ttft_report(spark, _inv(spark, source_dir), _catalog(spark, source_dir), run_dir(spark, "ttft_report"))


def latency_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.latency_report(spark, _inv(spark, source_dir), run_dir(spark, "latency_report"))


def throughput_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.throughput_report(spark, _inv(spark, source_dir), run_dir(spark, "throughput_report"))


def overview_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.overview_report(
        spark,
        _inv(spark, source_dir),
        _catalog(spark, source_dir),
        run_dir(spark, "overview_report"),
        read_day_requests(spark, source_dir),
    )


def user_report(spark: SparkSession, source_dir: str) -> DataFrame:
    kept = kept_dir(spark, "per_user", table_path(source_dir, "invocations"))
    return reports.user_report(spark, _inv(spark, source_dir), run_dir(spark, "user_report"), kept)


# Capacity and comparison --------------------------------------------------------------------


def iat_heatmap_correlation(spark: SparkSession, source_dir: str) -> DataFrame:
    return arrivals.heatmap_correlation(arrivals.iat_pairs(_inv(spark, source_dir), modes=("model",)))


def concurrency_by_hour(spark: SparkSession, source_dir: str) -> DataFrame:
    return capacity.concurrency_by_hour(_inv(spark, source_dir))


def keep_alive_simulation(spark: SparkSession, source_dir: str) -> DataFrame:
    return capacity.keep_alive_simulation(_inv(spark, source_dir))


def hourly_load_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    return capacity.hourly_load_forecast(_inv(spark, source_dir))


def model_transitions(spark: SparkSession, source_dir: str) -> DataFrame:
    return capacity.model_transitions(_inv(spark, source_dir))


def model_catalog_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    return capacity.model_catalog_coverage(_inv(spark, source_dir), read_catalog_snapshots(spark, source_dir))


def trace_profile_by_group(spark: SparkSession, source_dir: str) -> DataFrame:
    return capacity.trace_profile_by_group(_inv(spark, source_dir), _catalog(spark, source_dir))


def unified_request_log(spark: SparkSession, source_dir: str) -> DataFrame:
    """Writes all three traces as one request table with model names and returns it as stored."""
    log = exports.unified_request_log(
        _inv(spark, source_dir), read_day_requests(spark, source_dir), read_trace_files(spark, source_dir)
    )
    out = os.path.join(run_dir(spark, "unified_request_log"), "requests")
    named = models.attach_model_name(log, _catalog(spark, source_dir))
    columns = ["trace", "invocation_id", "chute_id", "model_name", *[c for c in log.columns if c not in ("trace", "invocation_id", "chute_id")]]
    named.select(*columns).write.parquet(out)
    return spark.read.parquet(out)


# Other logs, catalogs and habits --------------------------------------------------------------


def name_at_request(spark: SparkSession, source_dir: str) -> DataFrame:
    return comparison.name_at_request(_inv(spark, source_dir), catalog_history(spark, source_dir))


def match_traces(spark: SparkSession, source_dir: str) -> DataFrame:
    return comparison.match_traces(read_table(spark, source_dir, "edge_requests"), _inv(spark, source_dir))


def one_day_vs_thirty_days(spark: SparkSession, source_dir: str) -> DataFrame:
    return comparison.trace_distance(read_day_requests(spark, source_dir), _inv(spark, source_dir))


def user_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    return habits.user_retention(_inv(spark, source_dir))


def models_used_together(spark: SparkSession, source_dir: str) -> DataFrame:
    return habits.models_used_together(_inv(spark, source_dir))


def load_change_points(spark: SparkSession, source_dir: str) -> DataFrame:
    return habits.load_change_points(_inv(spark, source_dir))


def latency_any_range(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stores a latency summary per model and date and answers every week of the trace from them."""
    path = os.path.join(run_dir(spark, "latency_any_range"), "days")
    summaries.store_latency_days(_inv(spark, source_dir), path)
    days = summaries.read_latency_days(spark, path)
    return summaries.latency_in_ranges(days, summaries.every_week(days))


def streaming_sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    ensure_utc(spark)
    return sessions.streaming_sessions(
        spark, table_path(source_dir, "invocations"), stream_dir(spark, "streaming_sessions", source_dir)
    )


# Workload studies -----------------------------------------------------------------------------


def gap_tail_fit(spark: SparkSession, source_dir: str) -> DataFrame:
    return workload.gap_tail_fit(_inv(spark, source_dir))


def predict_ttft(spark: SparkSession, source_dir: str) -> DataFrame:
    return latency.predict_ttft(_inv(spark, source_dir))


def release_trace(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pseudonyms depend on the setting `spark.tracelens.release.secret`. Without it, a random secret is
    made once and kept in the shared folder beside the private table of pseudonyms."""
    secret = spark.conf.get("spark.tracelens.release.secret", None)
    if not secret:
        new = lambda: spark.createDataFrame([(secrets.token_hex(32),)], "secret string")
        secret = sinks.stored_table(spark, kept_dir(spark, "release_secret"), new).first()["secret"]
    path, private = run_dir(spark, "released_trace"), run_dir(spark, "private_pseudonyms")
    return workload.release_trace(_inv(spark, source_dir), secret, path, private)
