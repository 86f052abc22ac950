"""Cross-venue mid-price pairing jobs on the reception and extraction clocks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lagscope.config import DEFAULT_CONFIG, AnalysisConfig
from lagscope.operators.asof import EXTRACTION, PAIR_CLUSTER, RECEPTION, pairs
from lagscope.plans.inputs import left_ticks, right_ticks, store_for
from lagscope.sources.store import TableStore


def _pairs(spark, data_dir, clock, config, chunked=True, ties="last") -> DataFrame:
    return pairs(left_ticks(spark, data_dir), right_ticks(spark, data_dir), clock, config, chunked, ties)


def pairs_by_reception(
    spark: SparkSession,
    data_dir: str,
    config: AnalysisConfig = DEFAULT_CONFIG,
    store: TableStore | None = None,
) -> DataFrame:
    """Left mid prices with the latest right mid price on the reception clock, stored."""
    result = _pairs(spark, data_dir, RECEPTION, config)
    return store_for(spark, store, "pairs_by_reception").save(result, "pairs_by_reception", PAIR_CLUSTER)


def pairs_by_extraction(
    spark: SparkSession,
    data_dir: str,
    config: AnalysisConfig = DEFAULT_CONFIG,
    store: TableStore | None = None,
) -> DataFrame:
    """The same pairing on the extraction clock, stored."""
    result = _pairs(spark, data_dir, EXTRACTION, config)
    return store_for(spark, store, "pairs_by_extraction").save(result, "pairs_by_extraction", PAIR_CLUSTER)


def pairs_unbounded_asof(
    spark: SparkSession, data_dir: str, config: AnalysisConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Reception-clock pairing without the chunk reach limit."""
    return _pairs(spark, data_dir, RECEPTION, config, chunked=False)


def pairs_all_ties(
    spark: SparkSession, data_dir: str, config: AnalysisConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Reception-clock pairing that keeps every right row tied at the matched clock."""
    return _pairs(spark, data_dir, RECEPTION, config, ties="all")
