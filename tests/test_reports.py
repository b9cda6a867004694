"""The inter-arrival report writes the same tables the standalone operators compute, although
it derives the gaps and pairs once and shares them."""

from __future__ import annotations

import tempfile

import pytest

from tracelens.operators import arrivals
from tracelens.plans import reports
from tracelens.sources.tables import read_invocations

from helpers import assert_frames_match

STANDALONE = {
    "inter_arrival": arrivals.inter_arrival,
    "inter_arrival_per_user": arrivals.inter_arrival_per_user,
    "iat_ecdf": arrivals.iat_ecdf,
    "iat_summary": arrivals.iat_summary,
    "iat_box_by_hour": arrivals.iat_box_by_hour,
    "iat_box_by_day": arrivals.iat_box_by_day,
    "iat_autocorrelation": arrivals.iat_autocorrelation,
    "iat_heatmap": arrivals.iat_heatmap,
    "iat_mode_comparison": arrivals.iat_mode_comparison,
}


@pytest.fixture(scope="module")
def written(spark, odd_dir):
    inv = read_invocations(spark, odd_dir)
    manifest = reports.arrival_time_report(spark, inv, tempfile.mkdtemp(prefix="arrival-report-"))
    return inv, {r["table"]: (r["path"], r["rows"]) for r in manifest.collect()}


@pytest.mark.parametrize("name", sorted(STANDALONE))
def test_report_table_equals_operator(spark, written, name):
    inv, tables = written
    path, rows = tables[name]
    expected = STANDALONE[name](inv)
    got = spark.read.schema(expected.schema).parquet(path)
    assert got.count() == rows
    assert_frames_match(got.select(*expected.columns).toPandas(), expected.toPandas())
