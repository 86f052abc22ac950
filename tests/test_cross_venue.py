"""Cross-venue comparison jobs against SQL."""

from __future__ import annotations

from collections import Counter
from dataclasses import replace

import pytest

from lagscope.config import DEFAULT_CONFIG
from lagscope.operators import compare
from lagscope.operators.asof import EXTRACTION, RECEPTION, pairs
from lagscope.operators.compare import RELATIVE_SCHEMA
from lagscope.operators.episodes import collapse_runs, episode_messages
from lagscope.operators.timing import stream_timing
from lagscope.plans import cross_venue
from lagscope.plans.tables import AnalysisTables
from lagscope.sources.store import TableStore

TABLES = {
    "clock_comparison": "comparison",
    "relative_timing": "relative",
    "relative_deciles": "deciles",
    "dislocation": "dislocation",
    "mismatch_by_episode": "mismatch_by_episode",
}


@pytest.fixture(scope="module")
def tables(spark, sf001):
    return AnalysisTables(spark, sf001, store=TableStore.fresh(spark, "test-cross-venue"))


@pytest.fixture(scope="module")
def odd_tables(spark, odd_dir):
    return AnalysisTables(spark, odd_dir, store=TableStore.fresh(spark, "test-cross-venue-odd"))


def test_cross_venue_run_is_rerunnable(spark, sf0001):
    store = TableStore.fresh(spark, "test-rerun")
    first = Counter(cross_venue.cross_venue_run(spark, sf0001, store=store).collect())
    stored = Counter(store.load("relative_timing", RELATIVE_SCHEMA).collect())
    second = Counter(cross_venue.cross_venue_run(spark, sf0001, store=store).collect())
    assert first and second == first
    assert Counter(store.load("relative_timing", RELATIVE_SCHEMA).collect()) == stored


@pytest.mark.parametrize(
    "job, tables",
    [
        ("dislocation", {"clock_comparison", "relative_timing", "dislocation"}),
        ("mismatch_by_episode", {"clock_comparison", "price_episode_messages", "mismatch_by_episode"}),
        ("dislocation_derived_cadence", {"clock_comparison", "relative_timing", "right_price_gaps"}),
    ],
)
def test_only_tables_with_several_readers_are_stored(spark, sf0001, tmp_path, job, tables):
    getattr(cross_venue, job)(spark, sf0001, store=TableStore(spark, str(tmp_path)))
    assert {path.name for path in tmp_path.iterdir()} == tables


def test_whole_run_stores_every_table(spark, sf0001, tmp_path):
    cross_venue.cross_venue_run(spark, sf0001, store=TableStore(spark, str(tmp_path)))
    both_clocks = {"pairs_by_reception", "pairs_by_extraction", "clock_comparison"}
    timing = {"left_stream_timing", "right_stream_timing", "relative_timing", "relative_deciles"}
    assert {path.name for path in tmp_path.iterdir()} >= both_clocks | timing | {"dislocation", "mismatch_by_episode"}


def test_stored_pairs_are_not_shuffled_again_to_compare_them(spark, sf0001, monkeypatch):
    tables = AnalysisTables(spark, sf0001, store=TableStore.fresh(spark, "test-stored-pairs"))
    tables.build("pairs_re", "pairs_ext")
    expected = Counter(compare.clock_comparison(tables.pairs_re, tables.pairs_ext).collect())
    monkeypatch.delattr(compare, "clock_comparison")
    assert expected and Counter(tables.comparison.collect()) == expected


def test_deciles_weigh_the_differences_once(spark):
    message = ["TIMESTAMP '2026-03-03 14:10:00' AS event_time", "'A' AS left_symbol", "'calm' AS regime"]
    message += ["'mid_price' AS metric", "id AS left_reception_time_micro", "id AS left_extraction_time_micro"]
    relative = spark.range(1, 5).selectExpr(*message, "id * 10 AS d_lag_micro", "CAST(NULL AS LONG) AS d_d_micro")
    comparison = spark.range(1, 5).selectExpr(*message, "explode(sequence(1, IF(id = 4, 6, 1))) AS copy")
    store = TableStore.fresh(spark, "test-deciles")
    found = compare.relative_deciles(relative, comparison, keep=store.keep)
    assert {file.split("/")[-2] for file in found.inputFiles()} == {"weighted_differences"}
    row = found.first()
    assert [row[f"d_lag_micro_d{k}"] for k in range(1, 10)] == [10, 20, 30, 40, 40, 40, 40, 40, 40]
    assert row.d_d_micro_d5 is None


def ticks_every_50_seconds(spark, symbol, sequence):
    """Made-up mid prices over the pairing range, some of them extracted late."""
    time = f"{DEFAULT_CONFIG.start_us} + id * 50000000"
    return spark.range(66).selectExpr(
        f"timestamp_micros({time}) AS event_time",
        "'V' AS exchange",
        f"'{symbol}' AS symbol",
        "'mid_price' AS metric",
        "CAST(id AS DOUBLE) AS value",
        f"{sequence} AS sequence",
        f"{time} AS reception_time_micro",
        f"{time} + id % 3 * 40000000 AS extraction_time_micro",
        "0L AS is_first_update_after_resume",
    )


@pytest.mark.parametrize("slice_rows, shuffles", [(1_000_000, 1), (None, 1), (2, None)])
def test_runs_are_numbered_where_messages_were_timed(spark, capsys, slice_rows, shuffles):
    config = replace(DEFAULT_CONFIG, slice_target_rows=slice_rows)
    ticks = ticks_every_50_seconds(spark, "A-B", "id")
    # Made-up copies that bring several messages, and so runs, into each minute.
    ticks = ticks.selectExpr("*", "explode(sequence(0, 5)) AS n").selectExpr(
        "event_time",
        "exchange",
        "symbol",
        "metric",
        "value",
        "sequence * 6 + n AS sequence",
        "reception_time_micro + n AS reception_time_micro",
        "extraction_time_micro + n * n * (3 - n) AS extraction_time_micro",
        "is_first_update_after_resume",
    )
    ticks = spark.createDataFrame(ticks.collect(), ticks.schema)
    found = episode_messages(stream_timing(ticks, config, keep_minute=True), config)
    expected = Counter(episode_messages(stream_timing(ticks, config), config).collect())
    assert expected and Counter(found.collect()) == expected
    if shuffles:
        found.explain()
        assert capsys.readouterr().out.split("Initial Plan")[-1].count("Exchange") == shuffles


def test_wide_pairs_are_shuffled_once_to_find_their_run(tables, capsys):
    messages = tables.price_messages()
    runs = collapse_runs(messages)
    compare.mismatch_by_episode(tables.comparison, messages, runs).explain()
    joins = [line for line in capsys.readouterr().out.splitlines() if "Join" in line]
    # The last join, printed first, is the one with the pairs.
    assert "right_reception_time_micro" in joins[0] and "run_id" in joins[1]


@pytest.mark.parametrize("sequence, far_apart", [("id", False), ("nullif(id % 20, 7)", True)])
def test_both_pairings_meet_after_one_shuffle(spark, capsys, sequence, far_apart):
    left = ticks_every_50_seconds(spark, "AB", sequence)
    left = left.unionByName(left.where("value % 5 = 0"))
    right = ticks_every_50_seconds(spark, "A-B", "id")
    found = compare.clock_comparison_of_ticks(left, right)
    joined = compare.clock_comparison(*[pairs(left, right, clock) for clock in (RECEPTION, EXTRACTION)])
    assert Counter(found.collect()) == Counter(joined.collect())
    found.explain()
    plan = capsys.readouterr().out.split("Initial Plan")[-1]
    if not far_apart:
        assert plan.count("Exchange") == 1 and "Join" not in plan
