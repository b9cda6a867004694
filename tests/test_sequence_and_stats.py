"""Scans, quantiles and distributions against brute force and NumPy."""

from __future__ import annotations

import math
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tracelens.functions import sequence, stats
from tracelens.functions.sequence import sequenced, time_chunk
from tracelens.functions.stats import box_stats, correlation, ecdf, histogram, quantiles
from tracelens.operators import arrivals, clean
from tracelens.sources.tables import read_invocations


def _events(spark, n=600, seed=7):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        g = rnd.choice(["a", "a", "a", "b", "c"])  # one hot group
        t = rnd.choice([0, 1, 1, 2, 5, 60, 61, 3600]) * 1_000_000 + rnd.randint(0, 3) * 500_000
        w = rnd.choice([1, 2, None])
        rows.append((g, f"id{i:04d}", t, w, float(rnd.randint(0, 20))))
    df = spark.createDataFrame(rows, "g string, id string, t long, w long, v double")
    return df.withColumn("ts", F.timestamp_micros("t"))


def _scan(df):
    return sequenced(
        df, ["g"], ["ts", "id"], time_chunk("ts", 2), carry=["id", "ts"], pos="pos", total="tot",
        sums={"sw": F.coalesce("w", F.lit(0))},
    ).select("g", "id", "pos", "tot", "prev_id", "prev_ts", "sw").toPandas().sort_values("id").reset_index(drop=True)


def test_scan_matches_brute_force(spark):
    df = _events(spark)
    got = _scan(df)
    # Positions and previous ids in (ts, id) order per group.
    p = df.toPandas().sort_values(["g", "ts", "id"])
    p["pos"] = p.groupby("g").cumcount() + 1
    p["prev_id"] = p.groupby("g")["id"].shift(1)
    p["sw"] = p["w"].fillna(0).groupby(p["g"]).cumsum()
    exp = p.set_index("id").loc[got["id"]]
    assert list(exp["pos"]) == list(got["pos"]) and list(exp["sw"]) == list(got["sw"])
    assert [None if pd.isna(x) else x for x in exp["prev_id"]] == [None if pd.isna(x) else x for x in got["prev_id"]]


def test_gaps_do_not_depend_on_the_chunk_width(spark, small_dir):
    inv = read_invocations(spark, small_dir)
    a = arrivals.inter_arrival(inv).toPandas().sort_values("invocation_id").reset_index(drop=True)
    b = arrivals.inter_arrival(inv, chunk_seconds=600).toPandas().sort_values("invocation_id").reset_index(drop=True)
    pd.testing.assert_frame_equal(a, b)
    # Law: a model with n distinct requests has n - 1 gaps.
    n = inv.dropDuplicates(["invocation_id"]).groupBy("chute_id").count().toPandas().set_index("chute_id")["count"]
    gaps = a.groupby("chute_id").size()
    assert (gaps == (n - 1)[gaps.index]).all()
    assert int((n - 1).sum()) == len(a)


def test_quantiles_match_numpy(spark):
    rnd = random.Random(3)
    rows = [("tie", float(rnd.randint(0, 20))) for _ in range(700)] + [("wide", rnd.lognormvariate(0, 3)) for _ in range(60_000)]
    rows += [("one", 4.5), ("two", 1.0), ("two", 2.0), ("null", None)] + [("same", 7.0)] * 50 + [(f"n{n}", float(i * i)) for n in range(3, 14) for i in range(n)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(5)
    qs = {"min": 0.0, "p10": 0.1, "q1": 0.25, "med": 0.5, "p999": 0.999, "max": 1.0}
    got = quantiles(df, ["g"], "v", qs, lower_median="lm", extra=[F.avg("value").alias("mean")]).toPandas().set_index("g")
    groups = {g: np.sort(x["v"].to_numpy()) for g, x in df.where("v is not null").toPandas().groupby("g")}
    assert set(got.index) == set(groups)
    for g, v in groups.items():
        assert got.loc[g, "n"] == len(v) and math.isclose(got.loc[g, "mean"], v.mean())
        for name, q in qs.items():
            assert math.isclose(got.loc[g, name], np.quantile(v, q), rel_tol=1e-12), (g, name)
        assert got.loc[g, "lm"] == v[math.ceil(len(v) / 2) - 1]


@pytest.mark.parametrize("fences", ["p10p90", "tukey"])
def test_box_stats_whiskers_are_observations(spark, fences):
    df = _events(spark, n=400, seed=fences == "tukey")
    got = box_stats(df, ["g"], "v", fences=fences).toPandas().set_index("g")
    for g, sub in df.toPandas().groupby("g"):
        v = sub["v"].to_numpy()
        q1, q3 = np.quantile(v, 0.25), np.quantile(v, 0.75)
        lo, hi = (np.quantile(v, 0.1), np.quantile(v, 0.9)) if fences == "p10p90" else (q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1))
        wl = min(q1, v[v >= lo].min())
        wh = max(q3, v[v <= hi].max())
        row = got.loc[g]
        assert math.isclose(row["whisker_lo"], wl) and math.isclose(row["whisker_hi"], wh)
        assert row["n_outliers"] == int(((v < wl) | (v > wh)).sum())
        assert math.isclose(row["mean"], v.mean())


def test_ecdf_rises_to_one(spark):
    e = ecdf(_events(spark), ["g"], "v").toPandas()
    top = e.sort_values("value").groupby("g").tail(1)
    assert np.allclose(top["cdf"], 1.0)
    assert (e.groupby("g")["n"].sum() == e.groupby("g")["samples"].first()).all()


def test_histogram_matches_numpy(spark):
    df = _events(spark)
    got = histogram(df, "v", 50).toPandas().sort_values("bin")
    counts, edges = np.histogram(df.toPandas()["v"], bins=50)
    assert list(got["n"]) == list(counts)
    assert np.allclose(got["lo"], edges[:-1]) and np.allclose(got["hi"], edges[1:])


def test_histogram_of_constant_column_is_widened(spark):
    df = spark.createDataFrame([(3.0,), (3.0,)], "v double")
    got = histogram(df, "v", 50).toPandas()
    assert got["lo"].min() == 2.5 and got["hi"].max() == 3.5 and got["n"].sum() == 2


def test_spearman_uses_average_ranks_and_nulls_constant_sides(spark):
    rows = [("m", float(x), float(y)) for x, y in [(1, 2), (2, 2), (3, 5), (4, 4), (4, 9)]]
    rows += [("c", 1.0, float(y)) for y in range(5)]
    rows += [("s", 1.0, 2.0), ("s", 2.0, 3.0)]
    df = spark.createDataFrame(rows, "g string, x double, y double")
    got = correlation(df, ["g"], "x", "y", spearman_p=True).toPandas().set_index("g")
    p = pd.DataFrame([r[1:] for r in rows[:5]], columns=["x", "y"])
    assert math.isclose(got.loc["m", "spearman"], p["x"].rank().corr(p["y"].rank()))
    assert math.isclose(got.loc["m", "pearson"], p["x"].corr(p["y"]))
    assert pd.isna(got.loc["c", "pearson"]) and pd.isna(got.loc["c", "spearman_p"])
    assert pd.isna(got.loc["s", "spearman"])


def test_large_groups_are_scanned_in_chunks(spark, monkeypatch):
    rng = np.random.default_rng(3)
    rows = [(g, int(t), i) for g, n in (("a", 400), ("b", 7), ("c", 1)) for i, t in enumerate(rng.integers(0, 60, n))]
    df = spark.createDataFrame([*rows, (None, 1, 1)], "g string, t long, id long")
    scan = lambda: sequenced(df, ["g"], ["t", "id"], F.floor(F.col("t") / 7), carry=["id"], sums={"ts": F.col("t")}, following=True)
    found = {}
    for limit in (1_000, 20):
        monkeypatch.setattr(sequence, "LARGE_GROUP", limit)
        found[limit] = sorted(map(tuple, scan().select("g", "t", "id", "_pos", "_total", "prev_id", "next_id", "ts").collect()), key=str)
    expected = []
    for g in "abc":
        group = sorted((t, i) for h, t, i in rows if h == g)
        ids = [None, *[i for _, i in group], None]
        sums = np.cumsum([t for t, _ in group])
        expected += [(g, t, i, k + 1, len(group), ids[k], ids[k + 2], int(sums[k])) for k, (t, i) in enumerate(group)]
    assert found[1_000] == found[20] == sorted(expected, key=str)


def test_groups_counted_before_are_not_read_to_count_them(spark):
    rows = spark.createDataFrame([("a",)] * 3 + [("b",)], "g string")
    sizes = rows.groupBy("g").agg(F.count(F.lit(1)).alias("rows"))
    unreadable = rows.where(F.raise_error(F.lit("read")).isNull())
    assert sequence.large_groups(unreadable, ["g"], 2, sizes).count() == 1
    assert sequence.large_groups(unreadable, ["g"], 3, sizes) is None


def test_values_some_rows_back_cross_chunks(spark, monkeypatch):
    rows = [(g, t, t % 5) for g, n in (("a", 90), ("b", 9)) for t in range(n)]
    df = spark.createDataFrame(rows, "g string, t long, v long")
    expected = []
    for g, n in (("a", 90), ("b", 9)):
        sums = np.cumsum([t % 5 for t in range(n)]).tolist()
        expected += [(g, t, t - 6 if t >= 6 else None, sums[t - 6] if t >= 6 else None) for t in range(n)]
    for limit in (1_000, 20):  # chunks of 4 rows are shorter than the way back
        monkeypatch.setattr(sequence, "LARGE_GROUP", limit)
        got = sequenced(df, ["g"], ["t"], F.floor(F.col("t") / 4), sums={"s": F.col("v")}, back=6, back_of=["t", "s"])
        assert sorted(map(tuple, got.select("g", "t", "back_t", "back_s").collect())) == expected


def test_quantiles_of_groups_with_many_values_move_few_of_them(spark, monkeypatch):
    ordered, order = [], stats.cumulative
    monkeypatch.setattr(stats, "cumulative", lambda counts, *args: ordered.append(counts.count()) or order(counts, *args))
    df = spark.range(50_000).select(F.lit("a").alias("g"), (F.col("id") + 1.0).alias("v"))
    assert [tuple(r) for r in quantiles(df, ["g"], "v", {"median": 0.5}).collect()] == [("a", 50_000, 25_000.5)]
    assert ordered and max(ordered) < 5_000


def test_quantiles_of_large_groups_order_only_the_values_near_them(spark, monkeypatch):
    monkeypatch.setattr(sequence, "LARGE_GROUP", 50)
    ordered, order = [], stats.cumulative
    monkeypatch.setattr(stats, "cumulative", lambda counts, *args: ordered.append(counts.count()) or order(counts, *args))
    values = np.random.default_rng(4).lognormal(0, 3, 5_000).tolist()
    df = spark.createDataFrame([("a", v) for v in values] + [("b", 1.0), ("b", 4.0)], "g string, v double")
    got = {r.g: r for r in quantiles(df, ["g"], "v", {"q1": 0.25, "p99": 0.99}, lower_median="lm", extra=[F.max("value").alias("max")]).collect()}
    assert np.allclose([got["a"].q1, got["a"].p99], np.quantile(values, [0.25, 0.99]), rtol=1e-12)
    assert (got["a"].n, got["a"].lm, got["a"].max) == (5_000, sorted(values)[2_499], max(values))
    assert (got["b"].n, got["b"].q1, got["b"].lm, got["b"].max) == (2, 1.75, 1.0, 4.0)
    assert ordered and max(ordered) < 100


def test_only_rows_whose_id_repeats_are_shuffled(spark, tmp_path):
    spark.createDataFrame([(f"i{i % 90}", i % 90) for i in range(100)] + [(None, 1), (None, 1)], "invocation_id string, v long").write.parquet(str(tmp_path / "r"))
    rows = spark.read.parquet(str(tmp_path / "r"))
    once = clean.unique_requests(rows)
    assert sorted(map(tuple, once.collect()), key=str) == sorted([(f"i{i}", i) for i in range(90)] + [(None, 1)], key=str)
    again = clean.unique_requests(once.where("v > 20"))
    assert "Aggregate" not in clean.unique_requests(rows.where("v > 20"))._jdf.queryExecution().optimizedPlan().toString() and again.count() == 69
