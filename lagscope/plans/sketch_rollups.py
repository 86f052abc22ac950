"""Quantile jobs answered from stored mergeable summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lagscope.config import DEFAULT_CONFIG, AnalysisConfig
from lagscope.operators import sketches as sk
from lagscope.operators.compare import weighted_relative
from lagscope.operators.timing import STREAM_KEYS
from lagscope.plans.tables import AnalysisTables
from lagscope.sources.store import TableStore


def lag_quantile_sketch_rollup(
    spark: SparkSession, data_dir: str, config: AnalysisConfig = DEFAULT_CONFIG, store: TableStore | None = None
) -> DataFrame:
    """Stream-regime lag quantiles rolled up from stored per-minute sketches, both venues."""
    t = AnalysisTables(spark, data_dir, config, store)
    t.build("left_timing", "right_timing")
    minutes = sk.lag_sketches_by_minute(t.left_timing.unionByName(t.right_timing))
    stored = t.store.save(minutes, "lag_sketches_by_minute", STREAM_KEYS + ["regime"])
    return sk.rollup_lag_sketches(stored)


def relative_deciles_sketch_merge(
    spark: SparkSession, data_dir: str, config: AnalysisConfig = DEFAULT_CONFIG, store: TableStore | None = None
) -> DataFrame:
    """Deciles of the cross-venue lag differences over all hours, from stored hourly sketches."""
    t = AnalysisTables(spark, data_dir, config, store)
    hours = sk.relative_sketches_by_hour(weighted_relative(t.relative, t.comparison))
    stored = t.store.save(hours, "relative_sketches_by_hour", sk.RELATIVE_GROUP)
    return sk.merge_relative_sketches(stored)
