"""Reports against their SQL, on the regular and the odd tables."""

from __future__ import annotations

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from lagscope.config import DEFAULT_CONFIG
from lagscope.operators import reports as rp
from lagscope.operators.asof import RECEPTION, pairs
from lagscope.operators.episodes import lag_summary
from lagscope.operators.timing import stream_timing
from lagscope.plans.inputs import LEFT_TABLE, RIGHT_TABLE
from lagscope.plans.tables import AnalysisTables
from lagscope.sources.store import TableStore
from tests.test_plans import plan_text


def _tagged(t):
    return rp.with_source(t.left_ticks, LEFT_TABLE).unionByName(rp.with_source(t.right_ticks, RIGHT_TABLE))


def _both_timing(t):
    return t.left_timing.unionByName(t.right_timing)


REPORTS = {
    "pairing_coverage": lambda t: rp.pairing_coverage(t.pairs_re, t.pairs_ext),
    "chunk_reach_effect": lambda t: rp.chunk_reach_effect(
        t.pairs_re, pairs(t.left_ticks, t.right_ticks, RECEPTION, chunked=False)
    ),
    "tie_multiplicity": lambda t: rp.tie_multiplicity(
        t.pairs_re, pairs(t.left_ticks, t.right_ticks, RECEPTION, ties="all")
    ),
    "pair_age_quantiles": lambda t: rp.pair_age_quantiles(t.pairs_re, t.pairs_ext),
    "clock_effect_summary": lambda t: rp.clock_effect_summary(t.comparison),
    "dislocation_by_minute": lambda t: rp.dislocation_by_minute(t.dislocation),
    "mismatch_by_lag_decile": lambda t: rp.mismatch_by_lag_decile(t.dislocation),
    "top_dislocations": lambda t: rp.top_dislocations(t.dislocation),
    "freshness_pass_rate": lambda t: rp.freshness_pass_rate(t.comparison, t.relative, t.cadence),
    "mismatch_by_run_type": lambda t: rp.mismatch_by_run_type(t.mismatch_by_episode),
    "cadence_check": lambda t: rp.cadence_check(t.cadence, t.measured_cadence()),
    "minute_lag_profile": lambda t: rp.minute_lag_profile(_both_timing(t)),
    "negative_lag_share": lambda t: rp.negative_lag_share(t.left_ticks.unionByName(t.right_ticks)),
    "sequence_continuity": lambda t: rp.sequence_continuity(
        stream_timing(t.left_ticks, keep_gaps=True).unionByName(stream_timing(t.right_ticks, keep_gaps=True))
    ),
    "extraction_stalls": lambda t: rp.extraction_stalls(_both_timing(t)),
    "run_length_histogram": lambda t: rp.run_length_histogram(t.left_episodes.unionByName(t.right_episodes)),
    "regime_lag_contrast": lambda t: rp.regime_lag_contrast(lag_summary(_both_timing(t))),
    "venue_lag_comparison": lambda t: rp.venue_lag_comparison(t.left_timing, t.right_timing),
    "venue_symbol_coverage": lambda t: rp.venue_symbol_coverage(t.left_ticks, t.right_ticks),
    "stream_inventory": lambda t: rp.stream_inventory(t.left_ticks.unionByName(t.right_ticks)),
    "duplicate_ticks": lambda t: rp.duplicate_ticks(_tagged(t)),
    "resent_messages": lambda t: rp.resent_messages(_tagged(t)),
    "lag_stall_summary": lambda t: rp.lag_stall_summary(rp.extraction_stalls(_both_timing(t))),
    "pair_match_churn": lambda t: rp.pair_match_churn(t.comparison),
}


@pytest.fixture(scope="module")
def tables(spark, sf001):
    return AnalysisTables(spark, sf001, DEFAULT_CONFIG, TableStore.fresh(spark, "test-reports"))


@pytest.fixture(scope="module")
def odd_tables(spark, odd_dir):
    return AnalysisTables(spark, odd_dir, DEFAULT_CONFIG, TableStore.fresh(spark, "test-reports-odd"))


def test_top_dislocations_spread_does_not_change_result(tables):
    a = rp.top_dislocations(tables.dislocation, spread=1)
    b = rp.top_dislocations(tables.dislocation, spread=64)
    cols = ["left_symbol", "rank", "error_bps", "left_reception_time_micro"]
    assert sorted(a.select(cols).collect()) == sorted(b.select(cols).collect())


def test_coverage_law(tables):
    df = rp.pairing_coverage(tables.pairs_re, tables.pairs_ext)
    bad = df.where(F.col("both_sides") + F.col("reception_only") + F.col("extraction_only") != F.col("keys"))
    assert bad.count() == 0


def test_churn_slicing_does_not_change_result(tables):
    from dataclasses import replace

    a = rp.pair_match_churn(tables.comparison, replace(DEFAULT_CONFIG, slice_target_rows=3))
    b = rp.pair_match_churn(tables.comparison, replace(DEFAULT_CONFIG, slice_target_rows=None))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_coverage_deals_its_keys_by_their_number(spark):
    columns = "normalized_symbol string, regime string, metric string, left_symbol string, left_sequence long"
    rows = spark.createDataFrame([("A", "calm", "mid_price", "A", i) for i in range(100)], columns)
    by_reception = rows.withColumn("right_reception_time_micro", F.col("left_sequence"))
    by_extraction = rows.where("left_sequence < 40").withColumn("right_extraction_time_micro", F.lit(None).cast("long"))
    config = replace(DEFAULT_CONFIG, slice_target_rows=7)
    coverage = rp.pairing_coverage(by_reception, by_extraction, config)
    assert "hashpartitioning" in plan_text(coverage) and ", 20), REPARTITION_BY_NUM" in plan_text(coverage)
    assert [tuple(r) for r in coverage.collect()] == [("A", "calm", 100, 40, 60, 0, 100, 0)]
