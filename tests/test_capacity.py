"""Laws of the capacity and comparison jobs."""

from __future__ import annotations

import itertools
import os
import random

from pyspark.sql import functions as F

from helpers import assert_frames_match
from tracelens.functions import sequence, stats
from tracelens.operators import arrivals, capacity, latency, throughput, tokens
from tracelens.plans import jobs
from tracelens.sources.tables import read_invocations


def test_profile_by_model_id_equals_the_per_model_operators(spark, small_dir):
    inv = read_invocations(spark, small_dir)
    got = capacity.trace_profile_by_group(inv, jobs._catalog(spark, small_dir), by=["chute_id"]).withColumnRenamed("group_value", "chute_id")
    gaps = jobs.inter_arrival(spark, small_dir).groupBy("chute_id").agg(F.percentile("iat", 0.5).alias("median_iat"))
    peaks = jobs.peak_minute_tokens(spark, small_dir).select("chute_id", F.col("peak").alias("peak_tokens"))
    stats = jobs.model_stats(spark, small_dir).select("chute_id", "requests")
    expected = stats.join(gaps, "chute_id", "left").join(peaks, "chute_id", "left")
    assert_frames_match(got.select(expected.columns).toPandas(), expected.toPandas())


def test_profile_counts_its_groups_once_and_keeps_its_values_with_large_ones(spark, small_dir, monkeypatch):
    inv = read_invocations(spark, small_dir)
    some = F.pmod(F.xxhash64("invocation_id"), F.lit(10))  # users without a name, or with an empty one
    inv = inv.withColumn("user_id", F.when(some == 0, F.lit("")).when(some > 1, F.col("user_id")))
    counted, find = [], sequence.large_groups
    for module in (sequence, stats):
        monkeypatch.setattr(module, "large_groups", lambda df, by, most=None, sizes=None: counted.append(sizes is not None) or find(df, by, most, sizes))
    profile = lambda: capacity.trace_profile_by_group(inv, jobs._catalog(spark, small_dir)).toPandas()
    whole = profile()
    assert len(counted) == 6 and all(counted)
    users = inv.where("user_id != ''").groupBy("user_id").agg(F.count_distinct("invocation_id").alias("requests")).toPandas()
    assert_frames_match(whole[whole.grouping == "user_id"].rename(columns={"group_value": "user_id"})[["user_id", "requests"]], users)
    monkeypatch.setattr(sequence, "LARGE_GROUP", 20)
    assert_frames_match(profile(), whole)


def test_requests_without_ids_are_distinct(spark, small_dir):
    once = read_invocations(spark, small_dir).dropDuplicates(["invocation_id"])
    for measure in (arrivals.inter_arrival, throughput.peak_minute_tokens):
        got, expected = measure(once.drop("invocation_id")), measure(once).drop("invocation_id")
        assert_frames_match(got.toPandas(), expected.toPandas())


def test_a_renamed_trace_feeds_the_per_model_operators(spark, small_dir):
    """Catalog names take the place of ids, so any analysis runs on the rewritten trace."""
    renamed = jobs.replace_model_ids(spark, small_dir)
    per_name = renamed.dropDuplicates(["invocation_id"]).groupBy("model_name").agg((F.count("*") - 1).alias("n")).where("n > 0")
    gaps = arrivals.inter_arrival(renamed, by="model_name").groupBy("model_name").agg(F.count("*").alias("n"))
    assert_frames_match(gaps.toPandas(), per_name.toPandas())
    assert latency.ttft_percentiles_by_hour(renamed, by="user_id").columns[0] == "user_id"
    assert tokens.io_length_correlation(renamed, by="model_name").count() > 0
    assert throughput.peak_minute_tokens(renamed, by="function_name").count() > 0


def test_heatmap_correlation_counts_the_heatmap_pairs(spark, small_dir):
    cells = jobs.iat_heatmap(spark, small_dir).groupBy("chute_id").agg(F.sum("n").alias("n_pairs"))
    got = jobs.iat_heatmap_correlation(spark, small_dir).select("chute_id", "n_pairs")
    assert_frames_match(got.toPandas(), cells.toPandas())


def test_stream_goes_on_with_files_that_arrive_later(spark, small_dir, tmp_path):
    """The first run sees one file; the second continues with two more, repeats included."""
    from tracelens import streaming

    inv, source, state = read_invocations(spark, small_dir), str(tmp_path / "trace"), str(tmp_path / "state")
    part = F.pmod(F.xxhash64("invocation_id"), F.lit(2))
    inv.where(part == 0).coalesce(1).write.parquet(source)
    streaming.streaming_minute_load(spark, source, state)
    inv.where(part == 1).coalesce(1).write.mode("append").parquet(source)
    inv.limit(200).coalesce(1).write.mode("append").parquet(source)
    got = streaming.streaming_minute_load(spark, source, state, files_per_batch=1)
    expected = jobs.streaming_minute_load(spark, small_dir)
    assert_frames_match(got.toPandas(), expected.toPandas())
    assert os.path.isdir(state)


def _requests(spark, rows):
    """Requests to model m made up for the test, as (id, start, completion or None)."""
    text = spark.createDataFrame([(i, "m", a, b) for i, a, b in rows], "invocation_id string, chute_id string, a string, b string")
    return text.select("invocation_id", "chute_id", F.to_timestamp("a").alias("started_at"), F.to_timestamp("b").alias("completed_at"))


def test_keep_alive_counts_a_start_at_the_very_end_as_warm(spark):
    day = "2025-03-01 "
    rows = _requests(spark, [
        ("1", day + "10:00:00", day + "10:00:10"),
        ("1", day + "10:00:00", day + "10:00:10"),
        ("2", day + "10:01:10", None),
        ("3", day + "10:02:10.000001", day + "10:00:00"),
    ])
    got = {r.timeout_seconds: r for r in capacity.keep_alive_simulation(rows, [60, 61]).collect()}
    assert (got[60].requests, got[60].cold_starts, got[60].loaded_seconds, got[60].idle_seconds) == (3, 2, 190.0, 180.0)
    assert (got[61].cold_starts, got[61].loaded_seconds, got[61].idle_seconds) == (1, 191.000001, 181.000001)


def test_keep_alive_matches_brute_force_and_counts_requests_once(spark, monkeypatch):
    """Requests made up for the test: equal starts, long ones over many others, missing and early completions, repeats."""
    rng = random.Random(3)
    rows = [(str(i), rng.choice("abc"), rng.randrange(40_000)) for i in range(600)]
    rows = [(*row, rng.choice([None, row[2] - 5, row[2], row[2] + rng.randrange(30), row[2] + 900])) for row in rows]
    df = spark.createDataFrame(rows + rows[:50] + [("n", None, 1, 2)], "invocation_id string, chute_id string, a long, b long")
    df = df.select("invocation_id", "chute_id", F.timestamp_seconds("a").alias("started_at"), F.timestamp_seconds("b").alias("completed_at"))
    expected = set()
    for model, timeout in itertools.product("abc", (7, 60)):
        runs = sorted((a, max(a, b or a)) for _, m, a, b in rows if m == model)
        busy, idle, cold, until = 0, timeout, 1, runs[0][0]
        for start, end in runs:
            cold += start - until > timeout
            idle += min(max(start - until, 0), timeout)
            busy, until = busy + max(end - max(start, until), 0), max(until, end)
        expected.add((model, timeout, len(runs), cold, float(busy + idle), float(idle)))
    counted, find = [], sequence.large_groups
    monkeypatch.setattr(sequence, "large_groups", lambda df, by, most=None, sizes=None: counted.append(sizes is not None) or find(df, by, most, sizes))
    for largest in (1000, 20):  # whole, and cut into chunks
        monkeypatch.setattr(sequence, "LARGE_GROUP", largest)
        assert {tuple(r) for r in capacity.keep_alive_simulation(df, (7, 60)).collect()} == expected
    assert counted == [True, True]
    unknown = df.limit(3).withColumn("started_at", F.lit(None).cast("timestamp")).withColumn("chute_id", F.lit("u"))
    assert {(r.requests, r.cold_starts) for r in capacity.keep_alive_simulation(unknown, [60]).collect()} == {(3, 1)}


def test_forecast_beats_last_week_and_ignores_the_test_week(spark, small_dir):
    inv = read_invocations(spark, small_dir).dropDuplicates(["invocation_id"])
    got = capacity.hourly_load_forecast(inv).toPandas()
    assert len(got) == 168 * inv.select("chute_id").distinct().count()
    assert ((got.actual - got.forecast) ** 2).sum() <= 0.65 * ((got.actual - got.baseline) ** 2).sum()
    assert (got.forecast >= 0).all()
    first, last = got.hour_start.min(), got.hour_start.max()
    assert got.actual.sum() == inv.where(F.col("started_at") >= F.lit(first)).count()
    # Without most of the test week's requests, every forecast stays as it was.
    fewer = inv.where((F.col("started_at") < F.lit(first)) | (F.col("started_at") >= F.lit(last)))
    again = capacity.hourly_load_forecast(fewer).toPandas()
    both = got.merge(again, on=["chute_id", "hour_start"])
    assert len(both) == len(again) and (abs(both.forecast_x - both.forecast_y) < 1e-9).all()


def test_forecast_and_keep_alive_of_short_and_empty_traces(spark):
    one = _requests(spark, [("1", "2025-03-01 10:00:00", None)])
    rows = capacity.hourly_load_forecast(one).collect()
    assert len(rows) == 168 and sum(r.actual for r in rows) == 1 and {(r.baseline, r.forecast) for r in rows} == {(0, 0.0)}
    assert capacity.hourly_load_forecast(one.limit(0)).count() == 0
    assert capacity.keep_alive_simulation(one.limit(0)).count() == 0
