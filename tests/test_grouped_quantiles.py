"""Spread quantiles equal the one-task ones, on ties, nulls and odd groups."""

from __future__ import annotations

import random

import pytest

from lagscope.functions.quantiles import DECILES
from lagscope.operators import grouped_quantiles
from lagscope.operators.grouped_quantiles import aggregate_with_quantiles


def values(kind):
    rng = random.Random(5)
    if kind == "distinct":
        return [("a", v) for v in rng.sample(range(-10**9, 10**9), 30_000)] + [("b", 7)]
    if kind == "ties":
        return [("a", rng.choice([0, 0, 0, 1, 5])) for _ in range(5_000)] + [(None, 3), (None, 4)]
    return [("a", None), ("b", None), ("b", 1), ("b", 2)]


@pytest.mark.parametrize("kind", ["distinct", "ties", "nulls"])
def test_spread_equals_single_task(spark, kind):
    df = spark.createDataFrame(values(kind), "g string, v long")
    wanted = {"q": ("v", [0.0, *DECILES, 0.95, 1.0]), "m": ("v", [0.5])}
    plain = aggregate_with_quantiles(df, ["g"], wanted)
    spread = aggregate_with_quantiles(df, ["g"], wanted, max_group_rows=0)
    assert plain.columns == spread.columns
    assert sorted(map(str, plain.collect())) == sorted(map(str, spread.collect()))


def test_many_equal_values_need_no_spreading(spark, monkeypatch):
    monkeypatch.delattr(grouped_quantiles, "spread_quantiles")
    df = spark.createDataFrame(values("ties"), "g string, v long")
    found = aggregate_with_quantiles(df.where("g = 'a'"), ["g"], {"q": ("v", [1.0])}, max_group_rows=100)
    assert found.first().q == [5.0]
