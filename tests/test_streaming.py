"""Live jobs end equal to their batch jobs, across a stop and restart."""

from __future__ import annotations

import uuid
from collections import Counter
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from lagscope.config import DEFAULT_CONFIG
from lagscope.operators import reports as rp
from lagscope.operators.asof import RECEPTION, pairs
from lagscope.operators.episodes import collapse_runs, episode_messages
from lagscope.operators.timing import stream_timing
from lagscope.plans.inputs import cadence_limits, left_ticks, right_ticks
from lagscope.sources.store import TableStore, storage_root
from lagscope.sources.ticks import CADENCE_SCHEMA, TICK_SCHEMA
from lagscope.streaming import jobs
from tests.helpers import assert_same_rows, duck, load_sql

PARTS = 4


def split_in_file_order(spark, ticks, folder, parts=PARTS):
    """Write the table as `parts` files in file order, one write per file (oldest first)."""
    rows = ticks.withColumn("_pos", F.monotonically_increasing_id())
    cuts = rows.approxQuantile("_pos", [i / parts for i in range(1, parts)], 0.0)
    edges = [None, *cuts, None]
    written = []
    for i in range(parts):
        part = rows
        if edges[i] is not None:
            part = part.where(F.col("_pos") > edges[i])
        if edges[i + 1] is not None:
            part = part.where(F.col("_pos") <= edges[i + 1])
        path = f"{folder}/part-{i}"
        part.drop("_pos").coalesce(1).write.parquet(path)
        written.append(path)
    return written


def staged_folders(spark, name):
    base = f"{storage_root(spark)}/test-stream-{name}-{uuid.uuid4().hex}"
    return base, f"{base}/store", f"{base}/checkpoint"


def feed(spark, src_parts, target, upto):
    """Make the first `upto` part files visible in the source folder."""
    for i, path in enumerate(src_parts[:upto]):
        spark.read.parquet(path).coalesce(1).write.mode("append").parquet(target)


def rows(df):
    return Counter(df.collect())


@pytest.fixture(scope="module")
def parted(spark, sf0001):
    base = f"{storage_root(spark)}/test-parts-{uuid.uuid4().hex}"
    return {
        "left": split_in_file_order(spark, left_ticks(spark, sf0001), f"{base}/left"),
        "right": split_in_file_order(spark, right_ticks(spark, sf0001), f"{base}/right"),
    }


def test_live_timing_survives_restart(spark, sf0001, parted):
    base, store_dir, ckpt = staged_folders(spark, "timing")
    src = f"{base}/right"
    feed(spark, parted["right"], src, 2)
    store = TableStore(spark, store_dir)
    jobs.live_stream_timing(spark, src, store, ckpt)
    spark.read.parquet(*parted["right"][2:]).coalesce(1).write.mode("append").parquet(src)
    result = jobs.live_stream_timing(spark, src, store, ckpt)
    assert rows(result) == rows(stream_timing(right_ticks(spark, sf0001)))


def test_live_episodes(spark, sf0001, parted):
    base, store_dir, ckpt = staged_folders(spark, "episodes")
    src = f"{base}/right"
    feed(spark, parted["right"], src, PARTS)
    result = jobs.live_episodes(spark, src, TableStore(spark, store_dir), ckpt)
    expected = collapse_runs(episode_messages(stream_timing(right_ticks(spark, sf0001))))
    assert rows(result) == rows(expected)


def test_live_gap_alerts(spark, sf0001, parted):
    base, store_dir, ckpt = staged_folders(spark, "alerts")
    feed(spark, parted["left"], f"{base}/left", PARTS)
    feed(spark, parted["right"], f"{base}/right", PARTS)
    result = jobs.live_gap_alerts(spark, f"{base}/left", f"{base}/right", TableStore(spark, store_dir), ckpt)
    timing = stream_timing(left_ticks(spark, sf0001)).unionByName(stream_timing(right_ticks(spark, sf0001)))
    expected = timing.where(F.col("d_status").isin("sequence_gap", "first_after_resume"))
    assert rows(result) == rows(expected)


def test_live_minute_lag(spark, sf0001, parted):
    base, store_dir, ckpt = staged_folders(spark, "minute-lag")
    feed(spark, parted["left"], f"{base}/left", PARTS)
    feed(spark, parted["right"], f"{base}/right", PARTS)
    result = jobs.live_minute_lag(spark, f"{base}/left", f"{base}/right", TableStore(spark, store_dir), ckpt)
    timing = stream_timing(left_ticks(spark, sf0001)).unionByName(stream_timing(right_ticks(spark, sf0001)))
    expected = rp.minute_lag_profile(timing)
    got = {tuple(r[:4]): (r["messages"], round(r["mean_lag_micro"], 6), r["max_lag_micro"]) for r in result.collect()}
    mean = timing.groupBy("exchange", "symbol", "metric", rp.minute_bucket("event_time").alias("minute")).agg(
        F.avg("lag_micro").alias("m")
    )
    means = {tuple(r[:4]): round(r["m"], 6) for r in mean.collect()}
    want = {tuple(r[:4]): (r["messages"], means[tuple(r[:4])], r["max_lag_micro"]) for r in expected.collect()}
    assert got == want


def test_live_pairs(spark, sf0001, parted):
    base, store_dir, ckpt = staged_folders(spark, "pairs")
    feed(spark, parted["left"], f"{base}/left", PARTS)
    feed(spark, parted["right"], f"{base}/right", PARTS)
    result = jobs.live_pairs(spark, f"{base}/left", f"{base}/right", TableStore(spark, store_dir), ckpt)
    expected = pairs(left_ticks(spark, sf0001), right_ticks(spark, sf0001), RECEPTION)
    assert rows(result) == rows(expected)


def test_live_silence_alerts_survive_restart(spark, sf0001, parted):
    base, store_dir, ckpt = staged_folders(spark, "silences")
    src, store, cadence = f"{base}/right", TableStore(spark, store_dir), cadence_limits(spark, sf0001)
    feed(spark, parted["right"], src, 2)
    jobs.live_silence_alerts(spark, src, cadence, store, ckpt)
    spark.read.parquet(*parted["right"][2:]).coalesce(1).write.mode("append").parquet(src)
    result = jobs.live_silence_alerts(spark, src, cadence, store, ckpt)
    assert_same_rows(result, duck(sf0001), load_sql("silent_stream_alerts"))


def test_silence_is_reported_while_it_lasts_and_withdrawn(spark):
    base, store_dir, ckpt = staged_folders(spark, "silence")
    store, start = TableStore(spark, store_dir), DEFAULT_CONFIG.start_us
    # Made-up messages: A falls silent while B goes on; then a late message of A turns up.
    usual = [(s, "mid_price", "calm", 1_000_000.0, None) for s in "AB"]
    cadence = spark.createDataFrame(usual, CADENCE_SCHEMA)

    def alerts_after(batch, *messages):
        at = datetime.fromtimestamp(start // 1_000_000, timezone.utc)
        rows = [(at, "X", symbol, "mid_price", 1.0, 1, start + second * 1_000_000, None, None) for symbol, second in messages]
        spark.createDataFrame(rows, TICK_SCHEMA).coalesce(1).write.mode("append").parquet(f"{base}/ticks")
        jobs.live_silence_alerts(spark, f"{base}/ticks", cadence, store, ckpt)
        alerts = spark.read.parquet(f"{store.path(jobs.ALERT_TABLE)}/batch_id={batch}").collect()
        return {(r.symbol, (r.silence_start_micro - start) // 1_000_000, r.silence_end_micro) for r in alerts}

    assert alerts_after(0, ("A", 0), ("B", 2), ("B", 11)) == {("A", 0, None)}
    assert alerts_after(1, ("A", 6)) == set()
    assert alerts_after(2, ("B", 20)) == {("A", 6, None)}


LIVE = {
    "right_stream_timing": lambda spark, base, store, ckpt: jobs.live_stream_timing(spark, f"{base}/right", store, ckpt),
    "lag_episodes": lambda spark, base, store, ckpt: jobs.live_episodes(spark, f"{base}/right", store, ckpt),
    "gap_alerts": lambda spark, base, store, ckpt: jobs.live_gap_alerts(
        spark, f"{base}/left", f"{base}/right", store, ckpt
    ),
    "minute_lag": lambda spark, base, store, ckpt: jobs.live_minute_lag(
        spark, f"{base}/left", f"{base}/right", store, ckpt
    ),
    "pairs_by_reception": lambda spark, base, store, ckpt: jobs.live_pairs(
        spark, f"{base}/left", f"{base}/right", store, ckpt
    ),
}


class StoppedStore(TableStore):
    """Loses the partitions of one table at its second write, as a stop between delete and move would."""

    writes = 0
    stop_at = ""

    def save(self, df, name, *args, **kwargs):
        if name != self.stop_at:
            return super().save(df, name, *args, **kwargs)
        self.writes += 1
        if self.writes == 2:
            super().save(df.where(F.col("partition_marker")), name, *args, **kwargs)
            raise RuntimeError("stopped while writing")
        return super().save(df, name, *args, **kwargs)


@pytest.mark.parametrize("job", sorted(LIVE))
def test_stop_during_output_write_loses_nothing(spark, parted, job):
    base, store_dir, ckpt = staged_folders(spark, f"stop-{job}")
    feed(spark, parted["left"], f"{base}/left", PARTS)
    feed(spark, parted["right"], f"{base}/right", PARTS)
    stopped = StoppedStore(spark, store_dir)
    stopped.stop_at = job
    with pytest.raises(Exception, match="stopped while writing"):
        LIVE[job](spark, base, stopped, ckpt)
    resumed = LIVE[job](spark, base, TableStore(spark, store_dir), ckpt)
    whole = LIVE[job](spark, base, TableStore(spark, f"{base}/other-store"), f"{base}/other-checkpoint")
    assert rows(resumed) == rows(whole)
