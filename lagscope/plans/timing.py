"""Timing jobs: per-message lag and transition status of each venue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lagscope.config import DEFAULT_CONFIG, AnalysisConfig
from lagscope.operators.timing import TIMING_CLUSTER, stream_timing
from lagscope.plans.inputs import left_ticks, right_ticks, store_for
from lagscope.sources.store import TableStore
from lagscope.sources.ticks import scan_both_venues
from lagscope.sources.ticks import scan_time_range as scan_range


def right_stream_timing(
    spark: SparkSession,
    data_dir: str,
    config: AnalysisConfig = DEFAULT_CONFIG,
    store: TableStore | None = None,
) -> DataFrame:
    """Timing table of the right venue, stored by event hour."""
    timing = stream_timing(right_ticks(spark, data_dir), config)
    return store_for(spark, store, "right_stream_timing").save(
        timing, "right_stream_timing", TIMING_CLUSTER
    )


def left_stream_timing(
    spark: SparkSession,
    data_dir: str,
    config: AnalysisConfig = DEFAULT_CONFIG,
    store: TableStore | None = None,
) -> DataFrame:
    """Timing table of the left venue, from the same definition."""
    timing = stream_timing(left_ticks(spark, data_dir), config)
    return store_for(spark, store, "left_stream_timing").save(
        timing, "left_stream_timing", TIMING_CLUSTER
    )


def scan_time_range(
    spark: SparkSession, data_dir: str, config: AnalysisConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Right-venue ticks of the analysis hour, every column unchanged."""
    return scan_range(right_ticks(spark, data_dir), config.start_us, config.end_us)


def scan_both_venues_mid_prices(
    spark: SparkSession, data_dir: str, config: AnalysisConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Mid prices of both venues in the pairing range, as one table."""
    return scan_both_venues(left_ticks(spark, data_dir), right_ticks(spark, data_dir), config)
