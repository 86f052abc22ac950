"""Timing classification against SQL, on the regular and the odd tables."""

from __future__ import annotations

from dataclasses import replace

import pytest

from lagscope.config import DEFAULT_CONFIG
from lagscope.operators.timing import stream_timing
from lagscope.plans import timing
from lagscope.plans.inputs import right_ticks
from tests.helpers import assert_same_rows, duck, load_sql


def test_slicing_does_not_change_timing(spark, odd_dir):
    ticks = right_ticks(spark, odd_dir)
    sliced = stream_timing(ticks, replace(DEFAULT_CONFIG, slice_target_rows=3))
    plain = stream_timing(ticks, replace(DEFAULT_CONFIG, slice_target_rows=None))
    assert sliced.exceptAll(plain).count() == 0
    assert plain.exceptAll(sliced).count() == 0


@pytest.mark.parametrize("job", ["scan_time_range", "scan_both_venues_mid_prices"])
def test_scans_match_sql(spark, odd_dir, job):
    df = getattr(timing, job)(spark, odd_dir)
    sql = "scan_time_range" if job == "scan_time_range" else "scan_both_venues"
    assert_same_rows(df, duck(odd_dir), load_sql(sql))


def test_results_do_not_depend_on_session_time_zone(spark, sf0001):
    from collections import Counter

    from pyspark.sql import functions as F

    from lagscope.operators import episodes as ep
    from lagscope.sources.store import TableStore

    def as_instants(df):
        cols = [F.unix_micros(c).alias(c) if t == "timestamp" else F.col(c) for c, t in df.dtypes]
        return Counter(df.select(*cols).collect())

    def run():
        store = TableStore.fresh(spark, "test-zone")
        stored = store.save(stream_timing(right_ticks(spark, sf0001)), "t", ["symbol"])
        runs = ep.collapse_runs(ep.episode_messages(stored))
        return as_instants(stored), as_instants(runs)

    utc = run()
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        shifted = run()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert shifted == utc
