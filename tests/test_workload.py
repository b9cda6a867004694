"""Publishing the trace, fitting its gaps and predicting latency, on the small tables and on rows made up
for the test."""

from __future__ import annotations

import datetime as dt
import hmac
import os

import numpy as np
from pyspark.sql import functions as F

from tracelens.operators import latency, workload
from tracelens.sources.tables import read_invocations

START = dt.datetime(2025, 3, 1, 5)
REQUEST = "invocation_id string, chute_id string, user_id string, function_name string, started_at timestamp, completed_at timestamp, input_tokens long, output_tokens long, ttft double"


def _request(i, model="m", user="u", after=0.0, tokens=10, ttft=1.0):
    at = START + dt.timedelta(seconds=after)
    return (f"i{i}", model, user, "chat", at, at + dt.timedelta(seconds=2), tokens, 5, ttft)


def test_released_trace_hides_ids_and_keeps_counts(spark, tmp_path):
    rows = [_request(1), _request(1), _request(2, user="", after=60), _request(3, "u", None, 90), _request(4, "n", "m", 1e5)]
    requests = spark.createDataFrame(rows, REQUEST)
    out = workload.release_trace(requests, "key", str(tmp_path / "a"), str(tmp_path / "b")).orderBy("start_seconds").collect()
    alias = lambda kind, i: hmac.new(b"key", f"{kind}:{i}".encode(), "sha256").hexdigest()[:32]
    assert [r.model_alias for r in out] == [alias("model", m) for m in "mmun"]
    assert [r.user_alias for r in out] == [alias("user", "u"), None, None, alias("user", "m")]
    assert [r.start_seconds for r in out] == [18000, 18060, 18090, 118000] and {r.duration for r in out} == {2.0}
    assert not {"invocation_id", "chute_id", "user_id"} & set(out[0].asDict())
    private = {(r.kind, r.id): r.alias for r in spark.read.parquet(str(tmp_path / "b")).collect()}
    assert private[("model", "u")] != private[("user", "u")] and len(private) == 5
    assert workload.release_trace(requests.limit(0), "key", str(tmp_path / "c"), str(tmp_path / "d")).count() == 0


def test_latency_prediction_beats_the_median_and_reads_no_later_latency(spark, data_root):
    requests = read_invocations(spark, os.path.join(data_root, "sf0.01"))
    found = latency.predict_ttft(requests).toPandas().set_index("invocation_id")
    first = found.started_at.min().floor("D")
    earlier = requests.where((F.col("started_at") < F.lit(first)) & (F.col("ttft") > 0) & ~F.isnan("ttft")).dropDuplicates(["invocation_id"])
    median = earlier.select(F.median("ttft")).first()[0]
    assert (found.ttft - found.predicted).abs().mean() < 0.8 * (found.ttft - median).abs().mean()
    later = F.when(F.col("started_at") >= F.lit(first), F.col("ttft") * 3).otherwise(F.col("ttft"))
    again = latency.predict_ttft(requests.withColumn("ttft", later)).toPandas().set_index("invocation_id")
    assert np.allclose(again.predicted.reindex(found.index), found.predicted)


def test_latency_prediction_of_odd_rows(spark):
    week = 8 * 86400
    rows = [_request(1), _request(2, ttft=float("nan")), _request(3, None, None, week, None), _request(4, "new", after=week, tokens=-1), _request(5, after=week)]
    found = {r.invocation_id: r.predicted for r in latency.predict_ttft(spark.createDataFrame(rows, REQUEST)).collect()}
    assert found == {"i3": 1.0, "i4": 1.0, "i5": 1.0}
    alone = latency.predict_ttft(spark.createDataFrame(rows[3:], REQUEST)).collect()
    assert [r.predicted for r in alone] == [None, None]
    assert latency.predict_ttft(spark.createDataFrame([], REQUEST)).count() == 0
