"""Matching of two logs, sets of models and load levels against brute force, on rows made up for the test."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random
from collections import defaultdict

import numpy as np
import pytest

from tracelens.operators import comparison, habits

START = dt.datetime(2025, 3, 1)
REQUEST = "invocation_id string, chute_id string, user_id string, started_at timestamp, input_tokens long, output_tokens long"


def _most_pairs(records, requests, fits):
    """Size of a maximum matching, by augmenting paths."""
    partner = {}

    def place(r, tried):
        for q in range(len(requests)):
            if q not in tried and fits(records[r], requests[q]):
                tried.add(q)
                if q not in partner or place(partner[q], tried):
                    partner[q] = r
                    return True
        return False

    return sum(place(r, set()) for r in range(len(records)))


def test_match_traces_finds_as_many_pairs_as_possible(spark):
    rng = random.Random(1)
    at = lambda: START + dt.timedelta(microseconds=rng.randrange(0, 120_000_000, 250_000))
    tokens = lambda: rng.choice([None, -1, 5])
    requests = [(f"q{i}", rng.choice("ab"), "u", at(), tokens(), 1) for i in range(150)]
    records = [(f"r{i}", rng.choice("ab"), at(), tokens(), 1) for i in range(150)]
    frame = spark.createDataFrame(records, "record_id string, chute_id string, timestamp timestamp, input_tokens long, output_tokens long")
    found = comparison.match_traces(frame, spark.createDataFrame([*requests, requests[0]], REQUEST)).collect()
    known = lambda n: -1 if n is None else n
    fits = lambda r, q: r[1] == q[1] and known(r[3]) == known(q[4]) and abs((r[2] - q[3]).total_seconds()) <= 2
    by_id, pairs = {x[0]: x for x in records + requests}, [(r.record_id, r.invocation_id) for r in found if r.invocation_id]
    assert sorted((r.record_id, r.chute_id, r.timestamp) for r in found) == sorted(r[:3] for r in records)
    assert len(pairs) == len(dict(pairs)) == len({q for _, q in pairs}) == _most_pairs(records, requests, fits)
    assert all(fits(by_id[r], by_id[q]) for r, q in pairs)
    assert all(r.offset_seconds == (r.timestamp - by_id[r.invocation_id][3]).total_seconds() for r in found if r.invocation_id)
    assert comparison.match_traces(frame.limit(0), spark.createDataFrame(requests, REQUEST)).count() == 0


def test_models_used_together_equal_all_subsets(spark):
    rng = random.Random(2)
    rows = [(f"i{i}", rng.choice("aabbcdef"), rng.choice(["u", "v", "w", None, ""]), START + dt.timedelta(hours=rng.randrange(800)), 1, 1) for i in range(500)]
    baskets = defaultdict(set)
    for _, model, user, at, _, _ in rows:
        if user:
            baskets[user, at.date()].add(model)
    held = defaultdict(int)
    for basket in baskets.values():
        for size in range(1, len(basket) + 1):
            for models in itertools.combinations(sorted(basket), size):
                held[models] += 1
    n = len(baskets)
    share = 7 / n  # exactly the share of sets in seven baskets
    expected = {m: (k, k / n, k / n / math.prod(held[x,] / n for x in m)) for m, k in held.items() if len(m) > 1 and k >= 7}
    found = {tuple(r.models): (r.baskets, r.share, r.lift) for r in habits.models_used_together(spark.createDataFrame(rows, REQUEST), share).collect()}
    assert found.keys() == expected.keys() and len(found) > 5
    for models, values in expected.items():
        assert found[models] == pytest.approx(values)


def test_load_levels_are_the_cheapest_cut(spark):
    rng = np.random.default_rng(3)
    load = np.concatenate([rng.poisson(m, 4) for m in (2, 9, 4)])
    penalty = 3 * load.mean() * math.log(len(load))
    spread = lambda x: float(((x - x.mean()) ** 2).sum())
    cuts = (c for k in range(len(load)) for c in itertools.combinations(range(1, len(load)), k))
    cost = lambda c: sum(spread(load[a:b]) + penalty for a, b in zip([0, *c], [*c, len(load)]))
    best = min(map(cost, cuts))
    rows = [(f"m{d}-{i}", "m", "u", START + dt.timedelta(days=d), 1, 1) for d, n in enumerate(load.tolist()) for i in range(n)]
    rows += [("x", "other", None, START, 1, 1), ("y", "other", None, START + dt.timedelta(days=len(load) - 1), 1, 1)]
    found = habits.load_change_points(spark.createDataFrame(rows, REQUEST)).orderBy("chute_id", "first_date").collect()
    mine = [r for r in found if r.chute_id == "m"]
    assert mine[0].cost == pytest.approx(best) and cost([(r.first_date - START.date()).days for r in mine[1:]]) == pytest.approx(best)
    assert sum(((r.last_date - r.first_date).days + 1) * r.mean_load for r in mine) == pytest.approx(load.sum())
    assert mine[0].change is None and all(b.change == pytest.approx(b.mean_load - a.mean_load) for a, b in zip(mine, mine[1:]))
    assert habits.load_change_points(spark.createDataFrame([], REQUEST)).count() == 0
