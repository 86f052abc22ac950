"""Lag runs and the statistics built on them, against SQL."""

from __future__ import annotations

from dataclasses import replace

import pytest

from lagscope.config import DEFAULT_CONFIG
from lagscope.operators import episodes as ep
from lagscope.operators.timing import stream_timing
from lagscope.plans import episodes
from lagscope.plans.inputs import right_ticks

JOBS = [
    "episode_messages",
    "lag_episodes",
    "stream_metrics",
    "persistent_run_quantiles",
    "lag_summary",
    "left_lag_episodes",
    "left_stream_metrics",
]


def test_slicing_does_not_change_runs(spark, odd_dir):
    ticks = right_ticks(spark, odd_dir)
    fine = replace(DEFAULT_CONFIG, slice_target_rows=3)
    plain = replace(DEFAULT_CONFIG, slice_target_rows=None)
    a = ep.episode_messages(stream_timing(ticks, fine), fine)
    b = ep.episode_messages(stream_timing(ticks, plain), plain)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_run_lengths_sum_to_messages(spark, sf001):
    runs = episodes.lag_episodes(spark, sf001)
    messages = episodes.episode_messages(spark, sf001)
    total = runs.agg({"run_length": "sum"}).collect()[0][0]
    assert total == messages.count()
