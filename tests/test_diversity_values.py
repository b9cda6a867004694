"""Diversity statistics against NumPy, on blocks made up for the test."""

from __future__ import annotations

import numpy as np
import pytest

from tracelens.operators import diversity


@pytest.fixture(scope="module")
def blocks():
    rng = np.random.default_rng(1)
    return [(f"u{u}", w, 1000, int(m)) for u in range(9) for w, m in enumerate(rng.poisson(4 + u, u + 1))] + [("u8", 9, 10, 60)]


def test_summary_ecdf_and_top_users_equal_numpy(spark, blocks):
    frame = spark.createDataFrame(blocks, "user_id string, window_idx long, requests long, models long")
    models = np.array([b[3] for b in blocks])
    s = diversity.diversity_summary(frame).first()
    assert (s.mean, s.median, s.p95) == pytest.approx((models.mean(), np.median(models), np.quantile(models, 0.95)))
    assert (s.min, s.max, s.users, s.windows) == (models.min(), models.max(), 9, len(blocks))
    assert {r.models: (r.n, r.cdf) for r in diversity.diversity_ecdf(frame).collect()} == {
        v: ((models == v).sum(), pytest.approx((models <= v).mean())) for v in set(models.tolist())
    }
    top = diversity.diversity_top_users(frame, top_n=3).orderBy("rank").collect()
    assert [(r["rank"], r.user_id, r.windows) for r in top] == [(1, "u8", 10), (2, "u7", 8), (3, "u6", 7)]
    for r in top:
        own = np.array([b[3] for b in blocks if b[0] == r.user_id])
        q1, q2, q3 = np.quantile(own, [0.25, 0.5, 0.75])
        inside = own[(own >= q1 - 1.5 * (q3 - q1)) & (own <= q3 + 1.5 * (q3 - q1))]
        expected = (own.mean(), q1, q2, q3, min(q1, inside.min()), max(q3, inside.max()), len(own) - len(inside))
        assert (r.mean, r.q1, r.median, r.q3, r.whisker_lo, r.whisker_hi, r.n_outliers) == pytest.approx(expected)
