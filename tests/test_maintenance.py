"""Clustered writes, ingest validation, slice backfills and timing merges."""

from __future__ import annotations

from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from lagscope.config import DEFAULT_CONFIG, to_micros
from lagscope.operators.asof import RECEPTION, pairs
from lagscope.operators.merge import load_timing_for_merge, merge_timing, save_timing_for_merge
from lagscope.operators.timing import TIMING_CLUSTER, stream_timing
from lagscope.functions.columns import dislocation_bps
from lagscope.plans import maintenance, pairing
from lagscope.plans.inputs import left_ticks, right_ticks
from lagscope.sources.store import APPEND, REPLACE, TableStore
from lagscope.sources.ticks import TICK_SCHEMA, SchemaMismatchError, read_ticks
from tests.helpers import assert_same_rows, duck, load_sql

# A three-minute pairing range: six slices, enough to exercise slice edges.
SHORT = replace(DEFAULT_CONFIG, pairing_end_us=to_micros("2026-03-03 14:03:00"))


def rows(df):
    return Counter(df.collect())


def test_write_modes(spark, sf0001):
    store = TableStore.fresh(spark, "test-write")
    expected = rows(stream_timing(right_ticks(spark, sf0001)))
    first = maintenance.write_hourly_clustered(spark, sf0001, store=store)
    assert rows(first) == expected
    again = maintenance.write_hourly_clustered(spark, sf0001, store=store, mode=REPLACE)
    assert rows(again) == expected
    doubled = maintenance.write_hourly_clustered(spark, sf0001, store=store, mode=APPEND)
    assert rows(doubled) == Counter({k: 2 * v for k, v in expected.items()})


def test_replace_leaves_other_hours(spark, sf0001):
    store = TableStore.fresh(spark, "test-hours")
    ticks = right_ticks(spark, sf0001)
    earlier = replace(DEFAULT_CONFIG, start_us=to_micros("2026-03-03 13:00:00"), end_us=DEFAULT_CONFIG.start_us)
    hour13 = rows(stream_timing(ticks, earlier))
    hour14 = rows(stream_timing(ticks))
    assert hour13, "the data holds rows before the analysis hour"
    store.save(stream_timing(ticks, earlier), "t", TIMING_CLUSTER)
    store.save(stream_timing(ticks), "t", TIMING_CLUSTER, mode=REPLACE)
    store.save(stream_timing(ticks), "t", TIMING_CLUSTER, mode=REPLACE)
    assert rows(store.load("t", stream_timing(ticks).schema)) == hour13 + hour14


@pytest.mark.parametrize("data", ["sf001", "odd_dir"])
def test_ingest_validation_matches_sql(spark, request, data):
    folder = request.getfixturevalue(data)
    df = maintenance.tick_ingest_validation(spark, folder)
    assert_same_rows(df, duck(folder), load_sql("tick_ingest_validation"))


def test_mismatched_file_is_rejected(spark, tmp_path):
    bad = spark.createDataFrame([(1, "x")], "sequence string, symbol string")
    bad.write.parquet(str(tmp_path / "bad.parquet"))
    with pytest.raises(SchemaMismatchError):
        read_ticks(spark, str(tmp_path / "bad.parquet"))
    assert TICK_SCHEMA.fieldNames()[0] == "event_time"


@pytest.mark.parametrize(
    "change",
    [
        lambda df: df.drop("sequence"),
        lambda df: df.withColumn("sequence", F.col("sequence").cast("string")),
        lambda df: df.withColumn("note", F.lit("x")),
    ],
    ids=["missing", "retyped", "extra"],
)
def test_one_wrong_file_among_many_is_rejected(spark, tmp_path, sf0001, change):
    good = right_ticks(spark, sf0001)
    path = str(tmp_path / "ticks.parquet")
    good.repartition(5).write.parquet(path)
    assert read_ticks(spark, path).count() == good.count()
    change(good.limit(1)).write.mode("append").parquet(path)
    with pytest.raises(SchemaMismatchError):
        read_ticks(spark, path)


def test_backfilled_slices_equal_a_full_run(spark, sf001):
    left, right = left_ticks(spark, sf001), right_ticks(spark, sf001)
    full = pairs(left, right, RECEPTION, SHORT)
    store = TableStore.fresh(spark, "test-backfill")
    step = SHORT.chunk_us
    for start in range(SHORT.start_us, SHORT.pairing_end_us, step):
        maintenance.store_pairs_slice(store, left, right, start, start + step, SHORT)
    assert rows(maintenance.load_pairs(store)) == rows(full)
    second = maintenance.backfill_pairs_slice(
        spark, sf001, SHORT, store, SHORT.start_us + step, SHORT.start_us + 3 * step
    )
    window = full.where(
        (F.unix_micros("event_time") >= SHORT.start_us + step) & (F.unix_micros("event_time") < SHORT.start_us + 3 * step)
    )
    assert rows(second) == rows(window)
    assert rows(maintenance.load_pairs(store)) == rows(full)


def test_resumed_pairing_stores_each_pair_once(spark, sf001):
    full = rows(pairs(left_ticks(spark, sf001), right_ticks(spark, sf001), RECEPTION, SHORT))
    store = TableStore.fresh(spark, "test-resume")
    maintenance.resume_pairing(spark, sf001, SHORT, store, max_slices=2)
    # A slice written but never recorded, as after a stop during the log write.
    start = SHORT.start_us + 2 * SHORT.chunk_us
    maintenance.store_pairs_slice(
        store, left_ticks(spark, sf001), right_ticks(spark, sf001), start, start + SHORT.chunk_us, SHORT
    )
    result = maintenance.resume_pairing(spark, sf001, SHORT, store)
    assert rows(result) == full


def test_merge_brings_stored_timing_up_to_date(spark, odd_dir):
    ticks = right_ticks(spark, odd_dir)
    store = TableStore.fresh(spark, "test-merge")
    early = ticks.where(F.col("reception_time_micro") < to_micros("2026-03-03 14:30:00"))
    save_timing_for_merge(store, "timing", stream_timing(early))
    before = rows(load_timing_for_merge(store, "timing").where(F.col("event_time") < F.lit("2026-03-03 14:20:00").cast("timestamp")))
    merged = merge_timing(store, "timing", ticks).drop("minute_of_hour")
    assert rows(merged) == rows(stream_timing(ticks))
    after = rows(load_timing_for_merge(store, "timing").where(F.col("event_time") < F.lit("2026-03-03 14:20:00").cast("timestamp")))
    assert after == before
    again = merge_timing(store, "timing", ticks).drop("minute_of_hour")
    assert rows(again) == rows(merged)


def test_short_last_chunk_is_stored(spark, sf0001):
    config = replace(DEFAULT_CONFIG, pairing_end_us=DEFAULT_CONFIG.start_us + 45_000_000)
    stored = maintenance.resume_pairing(spark, sf0001, config)
    assert rows(stored) == rows(pairing.pairs_by_reception(spark, sf0001, config).select(stored.columns))


def test_recomputed_slice_without_pairs_is_emptied(spark, sf0001):
    store = TableStore.fresh(spark, "test-emptied")
    left, right = left_ticks(spark, sf0001), right_ticks(spark, sf0001)
    middle = SHORT.start_us + 2 * SHORT.chunk_us
    maintenance.store_pairs_slice(store, left, right, SHORT.start_us, middle + SHORT.chunk_us, SHORT)
    before = maintenance.load_pairs(store)
    later = rows(before.where(F.unix_micros("event_time") >= middle))
    assert later and before.count() > sum(later.values())
    maintenance.store_pairs_slice(store, left.where("false"), right, SHORT.start_us, middle, SHORT)
    assert rows(maintenance.load_pairs(store)) == later


def test_every_file_of_a_folder_is_checked(spark, sf0001, tmp_path):
    ticks = right_ticks(spark, sf0001).limit(20)
    path = str(tmp_path / "ticks.parquet")
    ticks.coalesce(1).write.parquet(path)
    assert read_ticks(spark, path).count() == 20
    ticks.drop("extraction_time_micro").coalesce(1).write.mode("append").parquet(path)
    with pytest.raises(SchemaMismatchError):
        read_ticks(spark, path)


def test_empty_tables_are_reported(spark, sf0001, tmp_path):
    for name in ("binance_ticks", "kucoin_ticks"):
        right_ticks(spark, sf0001).where("false").write.parquet(str(tmp_path / f"{name}.parquet"))
    report = maintenance.tick_ingest_validation(spark, str(tmp_path)).collect()
    assert len(report) == 2 and all(r.rows_read == r.rows_repeated == 0 for r in report)


def test_nan_prices_give_no_dislocation(spark):
    row = spark.sql("SELECT double('NaN') AS a, 2.0D AS b").select(dislocation_bps("a", "b").alias("d")).first()
    assert row.d is None


def test_kept_files_cover_few_keys(spark, sf001):
    store = TableStore.fresh(spark, "test-ranges")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        table = maintenance.write_hourly_clustered(spark, sf001, store=store)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    files = table.groupBy(F.input_file_name().alias("file")).agg(F.min("symbol").alias("a"), F.max("symbol").alias("b"))
    ranges = sorted((r["a"], r["b"]) for r in files.collect())
    assert len(ranges) > 1
    assert all(earlier[1] <= later[0] for earlier, later in zip(ranges, ranges[1:]))
