"""Slices follow the number of rows, and small tables are not sliced."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import functions as F

from lagscope.operators import sliced
from lagscope.config import DEFAULT_CONFIG
from lagscope.operators.asof import pairs
from lagscope.operators.sliced import SLICE, plan_slices
from lagscope.operators.timing import stream_timing
from lagscope.plans.inputs import left_ticks, right_ticks
from tests.test_plans import plan_text

TARGET = 50


def burst(spark, extra=()):
    """A stream with 1,000 rows in 2 ms of one minute, and a quiet one."""
    rows = [("busy", 1_000_000 + 2 * i) for i in range(1000)]
    rows += [("busy", 30_000_000 + 1_000_000 * i) for i in range(20)]
    rows += [("quiet", 1_000_000 * i) for i in range(10)]
    return spark.createDataFrame([*rows, *extra], "stream string, clock long")


def slice_sizes(df):
    sliced, column = plan_slices(df, ["stream"], "clock", TARGET)
    assert column == SLICE
    return {tuple(r[:2]): r[2] for r in sliced.groupBy("stream", SLICE).count().collect()}


def test_no_slice_exceeds_twice_the_target(spark):
    sizes = slice_sizes(burst(spark))
    assert max(sizes.values()) <= 2 * TARGET
    assert len(sizes) < 60


def test_far_off_clock_moves_no_cut(spark):
    stray = slice_sizes(burst(spark, [("busy", 10**15)]))
    for key, size in slice_sizes(burst(spark)).items():
        assert stray[key] == size


def test_equal_clocks_stay_together(spark):
    same = burst(spark, [("busy", 5_000_000)] * 300)
    sliced, _ = plan_slices(same, ["stream"], "clock", TARGET)
    assert sliced.where("stream = 'busy' AND clock = 5000000").select(SLICE).distinct().count() == 1


def test_rows_without_clock_come_first(spark):
    sliced, _ = plan_slices(burst(spark, [("busy", None)]), ["stream"], "clock", TARGET)
    first = sliced.where("stream = 'busy'").orderBy(SLICE).first()
    assert first["clock"] is None


def test_small_partitions_take_one_scan_and_one_shuffle(spark, sf0001):
    left, right = left_ticks(spark, sf0001), right_ticks(spark, sf0001)
    timing = plan_text(stream_timing(left)).split("\n\n")[0]
    assert timing.count("Scan parquet") == 1 and timing.count("Exchange") == 1
    paired = plan_text(pairs(left, right)).split("\n\n")[0]
    assert paired.count("Scan parquet") == 2 and paired.count("Exchange") == 1


def test_slicing_keeps_a_burst_in_order(spark, sf0001):
    ticks = right_ticks(spark, sf0001).withColumn("reception_time_micro", F.col("reception_time_micro") % 7 + 10**15)
    sliced = stream_timing(ticks, replace(DEFAULT_CONFIG, slice_target_rows=4))
    plain = stream_timing(ticks, replace(DEFAULT_CONFIG, slice_target_rows=None))
    assert sliced.exceptAll(plain).count() == 0 and plain.exceptAll(sliced).count() == 0


def test_many_small_partitions_are_dealt_to_many_tasks(spark):
    rows = spark.range(1000).selectExpr("id % 200 AS stream", "id AS clock")
    dealt, slice_col = sliced.plan_slices(rows, ["stream"], "clock", 10)
    assert slice_col is None
    assert dealt.rdd.getNumPartitions() == 100


def test_dealt_rows_keep_their_tasks(spark):
    usual = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = spark.range(100)
    assert sliced.deal(rows, ["id"], 2).rdd.getNumPartitions() == usual
    assert sliced.deal(rows, ["id"], usual + 3).rdd.getNumPartitions() == usual + 3
