"""Approximate and sketch-based quantiles within their rank-error bounds."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest

from lagscope.operators import episodes as ep
from lagscope.operators import sketches as sk
from lagscope.operators.compare import weighted_relative
from lagscope.plans.tables import AnalysisTables
from lagscope.sources.store import TableStore


def exact_rank(p: float, n: int) -> int:
    return max(1, math.ceil(round(p * n, 9)))


def within_bound(value, values, p, slack=0.01):
    """value is one of `values` lying between the exact quantiles at p -/+ slack."""
    if not values:
        return value is None
    ordered = sorted(values)
    n = len(ordered)
    lo = ordered[exact_rank(max(p - slack, 0.0), n) - 1]
    hi = ordered[min(exact_rank(min(p + slack, 1.0), n), n) - 1]
    return value in set(ordered) and lo <= value <= hi


@pytest.fixture(scope="module")
def tables(spark, sf001):
    return AnalysisTables(spark, sf001, store=TableStore.fresh(spark, "test-sketches"))


def test_lag_rollup_within_bound(tables):
    timing = tables.left_timing.unionByName(tables.right_timing)
    keys = ["exchange", "symbol", "metric", "regime"]
    values = defaultdict(list)
    for r in timing.select(*keys, "lag_micro").collect():
        values[tuple(r[k] for k in keys)].append(r["lag_micro"])
    rolled = sk.rollup_lag_sketches(sk.lag_sketches_by_minute(timing)).collect()
    assert len(rolled) == len(values)
    for r in rolled:
        group = values[tuple(r[k] for k in keys)]
        assert r["message_count"] == len(group)
        assert within_bound(r["median_d0_micro"], group, 0.5)
        assert within_bound(r["p95_d0_micro"], group, 0.95)


def test_relative_sketch_merge_within_bound(tables):
    weighted = weighted_relative(tables.relative, tables.comparison)
    keys = sk.RELATIVE_GROUP
    lag, dd = defaultdict(list), defaultdict(list)
    for r in weighted.select(*keys, "d_lag_micro", "d_d_micro").collect():
        k = tuple(r[c] for c in keys)
        lag[k] += [] if r["d_lag_micro"] is None else [r["d_lag_micro"]]
        dd[k] += [] if r["d_d_micro"] is None else [r["d_d_micro"]]
    merged = sk.merge_relative_sketches(sk.relative_sketches_by_hour(weighted)).collect()
    assert merged
    for r in merged:
        k = tuple(r[c] for c in keys)
        for j in range(1, 10):
            assert within_bound(r[f"d_lag_micro_d{j}"], lag[k], j / 10)
            assert within_bound(r[f"d_d_micro_d{j}"], dd[k], j / 10)


def test_approx_stream_metrics_within_bound(tables):
    timing = tables.right_timing
    runs = ep.collapse_runs(tables.right_messages, exact=False)
    approx = ep.stream_metrics(timing, runs, exact=False).collect()
    exact = {
        tuple(r[c] for c in ["exchange", "symbol", "metric", "regime", "run_sign"]): r
        for r in tables.right_metrics.collect()
    }
    lags = defaultdict(list)
    for r in timing.select("exchange", "symbol", "metric", "regime", "lag_micro").collect():
        lags[tuple(r)[:4]].append(r["lag_micro"])
    assert len(approx) == len(exact)
    for r in approx:
        key = tuple(r[c] for c in ["exchange", "symbol", "metric", "regime", "run_sign"])
        assert r["message_count"] == exact[key]["message_count"]
        assert r["episode_count"] == exact[key]["episode_count"]
        assert within_bound(r["median_d0_micro"], lags[key[:4]], 0.5)
        assert within_bound(r["p95_d0_micro"], lags[key[:4]], 0.95)
