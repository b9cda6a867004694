"""Stored latency summaries and streamed sessions against the same computation over whole tables."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
from pyspark.sql import functions as F

from tracelens.operators import summaries, users
from tracelens.streaming import sessions

START = dt.datetime(2025, 3, 1)


def test_ranges_are_answered_within_one_percent(spark, tmp_path):
    rng = random.Random(1)
    rows = [(f"i{i}", rng.choice("aab"), START + dt.timedelta(minutes=rng.randrange(9 * 1440)), rng.lognormvariate(0, 2)) for i in range(30_000)]
    rows += [("x", "a", START, None), ("y", "a", START, float("nan")), rows[0]]
    frame = spark.createDataFrame(rows, "invocation_id string, chute_id string, started_at timestamp, ttft double")
    path = str(tmp_path / "days")
    summaries.store_latency_days(frame.withColumn("ttft", F.lit(1.0)).where("started_at < '2025-03-03'"), path)
    summaries.store_latency_days(frame, path)  # replaces the two dates above
    days = summaries.read_latency_days(spark, path)
    found = summaries.latency_in_ranges(days, summaries.every_week(days)).collect()
    assert len(found) == 6 and {(r.last_date - r.first_date).days for r in found} == {6}
    for r in found:
        values = np.sort([t for i, m, at, t in rows[:30_000] if m == r.chute_id and r.first_date <= at.date() <= r.last_date])
        assert r.n == len(values)
        for name, q in summaries.QUANTILES.items():
            value, wanted = r[name], np.ceil(q * len(values))
            low, high = np.searchsorted(values, value) + 1, np.searchsorted(values, value, "right")
            assert low <= high and low - 0.01 * r.n <= wanted <= high + 0.01 * r.n


def test_streamed_sessions_equal_those_of_the_whole_table(spark, tmp_path):
    rng = random.Random(2)
    # Starts made up for the test: many lie exactly one idle timeout apart, and files are out of order.
    rows = [(f"i{i}", rng.choice("abc"), rng.choice(["u", "v", None, ""]), START + dt.timedelta(minutes=15 * rng.randrange(900))) for i in range(400)]
    schema = "invocation_id string, chute_id string, user_id string, started_at timestamp"
    source, state = str(tmp_path / "trace"), str(tmp_path / "state")
    for part in (rows[:150], rows[100:300], rows[250:] + rows[:20]):  # repeats across files and restarts
        spark.createDataFrame(part, schema).coalesce(2).write.mode("append").parquet(source)
        found = sessions.streaming_sessions(spark, source, state, files_per_batch=1)
    whole = users.user_sessions(spark.createDataFrame(rows, schema)).select(found.columns)
    assert sorted(found.collect()) == sorted(whole.collect())
    assert sorted(sessions.streaming_sessions(spark, source, state).collect()) == sorted(whole.collect())
