"""Cross-venue jobs: clock comparison, relative timing, deciles, dislocation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lagscope.config import DEFAULT_CONFIG, AnalysisConfig
from lagscope.operators import compare
from lagscope.plans.tables import AnalysisTables
from lagscope.sources.store import TableStore


def clock_comparison(
    spark: SparkSession, data_dir: str, config: AnalysisConfig = DEFAULT_CONFIG, store: TableStore | None = None
) -> DataFrame:
    """Both pairings of each left mid price side by side, stored."""
    return AnalysisTables(spark, data_dir, config, store).comparison


def relative_timing(
    spark: SparkSession, data_dir: str, config: AnalysisConfig = DEFAULT_CONFIG, store: TableStore | None = None
) -> DataFrame:
    """Lag and lag change of each compared left message and its right match, stored."""
    return AnalysisTables(spark, data_dir, config, store).relative


def relative_deciles(
    spark: SparkSession, data_dir: str, config: AnalysisConfig = DEFAULT_CONFIG, store: TableStore | None = None
) -> DataFrame:
    """Hourly deciles of the cross-venue lag differences, stored."""
    return AnalysisTables(spark, data_dir, config, store).deciles


def dislocation(
    spark: SparkSession, data_dir: str, config: AnalysisConfig = DEFAULT_CONFIG, store: TableStore | None = None
) -> DataFrame:
    """Fresh compared pairs with price gaps and flags, stored."""
    return AnalysisTables(spark, data_dir, config, store).dislocation


def mismatch_by_episode(
    spark: SparkSession, data_dir: str, config: AnalysisConfig = DEFAULT_CONFIG, store: TableStore | None = None
) -> DataFrame:
    """Compared pairs whose right match lies in a lag run, with the run, stored."""
    return AnalysisTables(spark, data_dir, config, store).mismatch_by_episode


def stream_cadence(spark: SparkSession, data_dir: str, config: AnalysisConfig = DEFAULT_CONFIG) -> DataFrame:
    """Measured median message gaps per right-venue stream and regime."""
    return AnalysisTables(spark, data_dir, config).measured_cadence()


def dislocation_derived_cadence(
    spark: SparkSession, data_dir: str, config: AnalysisConfig = DEFAULT_CONFIG, store: TableStore | None = None
) -> DataFrame:
    """Dislocation with freshness limits from cadence measured in the right ticks."""
    tables = AnalysisTables(spark, data_dir, config, store)
    cadence = tables.price_cadence()
    return compare.dislocation(tables.comparison, tables.relative, cadence, config)


def cross_venue_run(
    spark: SparkSession, data_dir: str, config: AnalysisConfig = DEFAULT_CONFIG, store: TableStore | None = None
) -> DataFrame:
    """Build and store every cross-venue table; return the dislocation rows.

    Stores both timing tables, both pairings, the comparison, relative
    timing, hourly deciles, dislocation and mismatch by episode.  Stored
    hours are replaced, so a rerun leaves the same rows.
    """
    tables = AnalysisTables(spark, data_dir, config, store)
    tables.build("left_timing", "right_timing", "pairs_re", "pairs_ext")
    tables.build("deciles", "mismatch_by_episode", "dislocation")
    return tables.dislocation


def full_analysis_run(
    spark: SparkSession, data_dir: str, config: AnalysisConfig = DEFAULT_CONFIG, store: TableStore | None = None
) -> DataFrame:
    """Run all thirteen analysis jobs in dependency order, storing each table once.

    Returns one row per stored table with its name and row count, read from
    the stored tables.
    """
    tables = AnalysisTables(spark, data_dir, config, store)
    tables.build("left_timing", "right_timing", "pairs_re", "pairs_ext")
    tables.build("right_messages", "relative")
    tables.build("right_episodes")
    tables.build("right_metrics", "run_quantiles", "deciles", "dislocation", "mismatch_by_episode")
    stored = {
        "right_stream_timing": tables.right_timing,
        "left_stream_timing": tables.left_timing,
        "episode_messages": tables.right_messages,
        "lag_episodes": tables.right_episodes,
        "stream_metrics": tables.right_metrics,
        "persistent_run_quantiles": tables.run_quantiles,
        "pairs_by_reception": tables.pairs_re,
        "pairs_by_extraction": tables.pairs_ext,
        "clock_comparison": tables.comparison,
        "relative_timing": tables.relative,
        "relative_deciles": tables.deciles,
        "dislocation": tables.dislocation,
        "mismatch_by_episode": tables.mismatch_by_episode,
    }
    counts = None
    for name, df in stored.items():
        one = df.groupBy().count().selectExpr(f"'{name}' AS table_name", "count AS rows")
        counts = one if counts is None else counts.unionByName(one)
    return counts
