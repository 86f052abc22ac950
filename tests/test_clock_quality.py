"""Clean ticks, clock drift, load and the cost of the clock, against SQL and small made-up cases."""

from __future__ import annotations

import random
from dataclasses import replace
from datetime import datetime, timezone
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from lagscope.config import DEFAULT_CONFIG
from lagscope.operators.clean_ticks import clean_ticks
from lagscope.operators.clock_skew import clock_skew_by_stream, hull_corners, lag_points, stream_floors
from lagscope.operators.load import arrivals_in_last_second
from lagscope.plans import maintenance, market_state
from lagscope.plans.inputs import left_ticks
from lagscope.sources.store import TableStore
from lagscope.sources.ticks import TICK_SCHEMA
from tests.helpers import assert_same_rows, duck, load_sql, rows_of_spark

SLICED = replace(DEFAULT_CONFIG, slice_target_rows=50)


def test_clean_ticks_match_sql_and_stay_clean(spark, odd_dir):
    store = TableStore.fresh(spark, "test-clean")
    clean = maintenance.clean_tick_store(spark, odd_dir, store)
    assert_same_rows(clean, duck(odd_dir), load_sql("clean_tick_store"))
    again = clean_ticks(clean.drop("copies"))
    assert again.agg(F.max("copies")).first()[0] == 1
    assert rows_of_spark(again, TICK_SCHEMA.fieldNames()) == rows_of_spark(clean, TICK_SCHEMA.fieldNames())


def test_clean_tick_store_is_replaced_whole(spark, sf0001, odd_dir):
    store = TableStore.fresh(spark, "test-clean")
    maintenance.clean_tick_store(spark, odd_dir, store)
    small = maintenance.clean_tick_store(spark, sf0001, store)
    assert_same_rows(small, duck(sf0001), load_sql("clean_tick_store"))


def test_first_copy_wins_and_unnumbered_rows_stay_apart(spark):
    at = datetime(2026, 3, 3, 14, tzinfo=timezone.utc)
    row = lambda sequence, reception, extraction, value=1.0: (
        at, "X", "A", "mid_price", value, sequence, reception, extraction, None
    )
    nan = float("nan")
    numbered = [row(1, 9, 3), row(1, 5, None), row(1, 5, 8), row(2, 1, 1, nan), row(2, 2, 1, nan)]
    unnumbered = [row(None, 5, 6), row(None, 5, 6), row(None, 5, 7)]
    made_up = spark.createDataFrame(numbered + unnumbered, TICK_SCHEMA)
    found = {(r.sequence, r.reception_time_micro, r.extraction_time_micro, r.copies) for r in clean_ticks(made_up).collect()}
    assert found == {(1, 5, 8, 3), (None, 5, 6, 2), (None, 5, 7, 1), (2, 1, 1, 2)}


def best_line(points):
    """Slope of the closest line below all points, by trying every pair."""
    lines = {Fraction(0)} | {Fraction(b[1] - a[1], b[0] - a[0]) for a in points for b in points if a[0] < b[0]}
    mean_x = Fraction(sum(x for x, _ in points), len(points))
    heights = {slope: min(y - slope * x for x, y in points) + slope * mean_x for slope in lines}
    return max(heights, key=lambda slope: (heights[slope], -abs(slope)))


def test_floor_is_the_closest_line_below(spark):
    pick = random.Random(3)
    streams = {str(i): [(pick.randrange(9), pick.randrange(-4, 5)) for _ in range(pick.randint(1, 12))] for i in range(80)}
    streams["vertex"] = [(0, 5), (1, 0), (2, 3)]
    streams["level"] = [(0, 4), (5, 4), (9, 4)]
    rows = [("X", name, "m", x, y) for name, points in streams.items() for x, y in points]
    points = spark.createDataFrame(rows, "exchange string, symbol string, metric string, x long, y long")
    found = {r.symbol: r for r in stream_floors(points.repartition(5)).collect()}
    assert found.keys() == streams.keys()
    for name, points in streams.items():
        assert found[name].slope == pytest.approx(float(best_line(points))), (name, points)
        assert found[name].messages == len(points)


def test_hull_of_hulls_is_the_hull():
    pick = random.Random(4)
    points = [(pick.randrange(50), pick.randrange(50)) for _ in range(200)]
    parts = [corner for i in range(4) for corner in hull_corners(points[i::4])]
    assert hull_corners(parts) == hull_corners(points)


def test_constant_clock_error_moves_the_floor_only(spark, sf0001):
    ticks = left_ticks(spark, sf0001)

    def floors(rows):
        points = lag_points(rows)
        return {(r.symbol, r.metric): r for r in clock_skew_by_stream(points, stream_floors(points)).collect()}

    before = floors(ticks)
    after = floors(ticks.withColumn("extraction_time_micro", F.col("extraction_time_micro") + 7000))
    for key, row in before.items():
        assert after[key].floor_micro == pytest.approx(row.floor_micro + 7000, abs=0.01)
        assert after[key].drift_ppm == pytest.approx(row.drift_ppm)
        assert after[key].p95_delay_micro == pytest.approx(row.p95_delay_micro, abs=0.01)


def test_load_counts_the_second_before(spark):
    pick = random.Random(5)
    times = [pick.choice([0, 1, 999_999, 1_000_000, 1_000_001, 2_000_000, pick.randrange(4_000_000)]) for _ in range(60)]
    rows = spark.createDataFrame([("X", t) for t in times], "exchange string, reception_time_micro long")
    found = {r.reception_time_micro: r.load for r in arrivals_in_last_second(rows).collect()}
    assert found == {t: sum(t - 1_000_000 < other <= t for other in times) for t in times}


def test_load_is_counted_in_one_shuffle(spark, sf0001):
    ticks = left_ticks(spark, sf0001)
    plan = arrivals_in_last_second(ticks, ticks.select("exchange", "reception_time_micro", "symbol"))
    assert plan._jdf.queryExecution().executedPlan().toString().count("Exchange ") == 1
