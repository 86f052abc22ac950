"""Incremental maintenance of a stored timing table.

Late ticks only change the stream-minutes they fall in: timing state resets
at every minute.  A merge therefore finds the stream-minutes whose input
rows changed, recomputes timing for those stream-minutes from the current
input, and rewrites only the minutes that contain them.  The timing table
used for merging is partitioned by event hour and minute of the hour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lagscope.config import DEFAULT_CONFIG, AnalysisConfig
from lagscope.operators.timing import (
    MINUTE_US,
    STREAM_KEYS,
    TIMING_CLUSTER,
    TIMING_SCHEMA,
    classify_transitions,
    timing_input,
    with_minute,
)
from lagscope.sources.store import TableStore

MINUTE_PARTITION = "minute_of_hour"
MERGE_SCHEMA = T.StructType(TIMING_SCHEMA.fields + [T.StructField(MINUTE_PARTITION, T.IntegerType())])
_KEYS = STREAM_KEYS + [MINUTE_US]


def _minute_of_hour(df: DataFrame) -> DataFrame:
    return df.withColumn(
        MINUTE_PARTITION,
        (F.pmod(F.unix_micros("event_time"), F.lit(3_600_000_000)) / F.lit(60_000_000)).cast("int"),
    )


def save_timing_for_merge(store: TableStore, name: str, timing: DataFrame) -> DataFrame:
    """Store a timing table partitioned by hour and minute of the hour."""
    return store.save(_minute_of_hour(timing), name, TIMING_CLUSTER, sub_partitions=[MINUTE_PARTITION])


def load_timing_for_merge(store: TableStore, name: str) -> DataFrame:
    return store.load(name, MERGE_SCHEMA, [MINUTE_PARTITION])


# Input columns that a timing row carries unchanged.
_CARRIED = [
    "exchange",
    "symbol",
    "metric",
    "event_time",
    "reception_time_micro",
    "extraction_time_micro",
    "sequence",
    "is_first_update_after_resume",
]


def _fingerprint(df: DataFrame) -> DataFrame:
    """Per stream-minute: row count and a sum of bounded row hashes (a multiset digest)."""
    h = F.pmod(F.xxhash64(*_CARRIED), F.lit(2_147_483_647))
    return with_minute(df).groupBy(*_KEYS).agg(
        F.struct(F.count(F.lit(1)), F.sum(h)).alias("_digest")
    )


def changed_stream_minutes(stored: DataFrame, current_rows: DataFrame) -> DataFrame:
    """Stream-minutes whose current input rows differ from the rows stored for them."""
    now = _fingerprint(current_rows).withColumnRenamed("_digest", "_now")
    before = _fingerprint(stored).withColumnRenamed("_digest", "_before")
    return (
        now.join(before, on=_KEYS, how="full")
        .where(~F.col("_now").eqNullSafe(F.col("_before")))
        .select(*_KEYS)
    )


def merge_timing(
    store: TableStore,
    name: str,
    ticks: DataFrame,
    config: AnalysisConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Bring stored timing table `name` up to date with `ticks`; return it.

    Only minutes holding a changed stream-minute are rewritten, each computed
    whole from `ticks`: a run stopped while writing leaves minutes that differ
    from the ticks, which the next run finds and repairs.  Merging again
    without new input writes nothing.
    """
    stored = load_timing_for_merge(store, name)
    current = timing_input(ticks, config)
    changed = changed_stream_minutes(stored.drop(MINUTE_PARTITION), current)
    minutes = [r[0] for r in changed.select(MINUTE_US).distinct().collect()]
    if not minutes:
        return stored
    touched = with_minute(current, config).where(F.col(MINUTE_US).isin(minutes)).drop(MINUTE_US)
    save_timing_for_merge(store, name, classify_transitions(touched, config))
    return load_timing_for_merge(store, name)
