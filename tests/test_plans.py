"""Physical plans of the core jobs: distributed, pushed down, JVM-only."""

from __future__ import annotations

import contextlib
import io

import pytest

from lagscope.operators import compare, reports
from lagscope.operators import episodes as ep
from lagscope.operators.asof import EXTRACTION, RECEPTION, pairs
from lagscope.operators.timing import stream_timing
from lagscope.plans.inputs import cadence_limits, left_ticks, right_ticks

FORBIDDEN = [
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
    "ArrowEvalPython",
    "SinglePartition",
]


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def frames(spark, data_dir):
    left, right = left_ticks(spark, data_dir), right_ticks(spark, data_dir)
    lt, rt = stream_timing(left), stream_timing(right)
    re, ext = pairs(left, right, RECEPTION), pairs(left, right, EXTRACTION)
    comparison = compare.clock_comparison(re, ext)
    relative = compare.relative_timing(comparison, lt, rt)
    messages = ep.episode_messages(rt)
    runs = ep.collapse_runs(messages)
    return {
        "timing": rt,
        "episodes": runs,
        "stream_metrics": ep.stream_metrics(rt, runs),
        "pairs": re,
        "comparison": comparison,
        "relative": relative,
        "deciles": compare.relative_deciles(relative, comparison),
        "mismatch_by_episode": compare.mismatch_by_episode(comparison, messages, runs),
        "stalls": reports.extraction_stalls(lt),
    }


@pytest.fixture(scope="module")
def plans(spark, sf0001):
    return {name: plan_text(df) for name, df in frames(spark, sf0001).items()}


@pytest.mark.parametrize(
    "name",
    ["timing", "episodes", "stream_metrics", "pairs", "comparison", "relative", "deciles", "mismatch_by_episode", "stalls"],
)
def test_plan_has_no_serial_or_python_step(plans, name):
    found = [word for word in FORBIDDEN if word in plans[name]]
    assert not found, f"{name} plan contains {found}"


def test_time_range_reaches_the_scan(plans):
    assert "PushedFilters: [IsNotNull(event_time), GreaterThanOrEqual(event_time" in plans["timing"]
    assert "EqualTo(metric,mid_price)" in plans["pairs"]


def test_dislocation_broadcasts_only_the_checked_cadence(spark, sf0001):
    left, right = left_ticks(spark, sf0001), right_ticks(spark, sf0001)
    comparison = compare.clock_comparison(pairs(left, right, RECEPTION), pairs(left, right, EXTRACTION))
    relative = compare.relative_timing(comparison, stream_timing(left), stream_timing(right))
    text = plan_text(compare.dislocation(comparison, relative, cadence_limits(spark, sf0001)))
    assert "BroadcastHashJoin" in text
    assert not [word for word in FORBIDDEN if word in text]
