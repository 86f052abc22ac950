"""Lag-run jobs: episode messages, runs, stream metrics and run quantiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lagscope.config import DEFAULT_CONFIG, AnalysisConfig
from lagscope.operators import episodes as ep
from lagscope.plans.tables import AnalysisTables
from lagscope.sources.store import TableStore


def episode_messages(
    spark: SparkSession, data_dir: str, config: AnalysisConfig = DEFAULT_CONFIG, store: TableStore | None = None
) -> DataFrame:
    """Non-zero valid right-venue lag changes with run number, stored."""
    return AnalysisTables(spark, data_dir, config, store).right_messages


def lag_episodes(
    spark: SparkSession, data_dir: str, config: AnalysisConfig = DEFAULT_CONFIG, store: TableStore | None = None
) -> DataFrame:
    """One row per right-venue lag run, stored."""
    return AnalysisTables(spark, data_dir, config, store).right_episodes


def left_lag_episodes(
    spark: SparkSession, data_dir: str, config: AnalysisConfig = DEFAULT_CONFIG, store: TableStore | None = None
) -> DataFrame:
    """Lag runs of the left venue, by the right venue's definition."""
    return AnalysisTables(spark, data_dir, config, store).left_episodes


def stream_metrics(
    spark: SparkSession, data_dir: str, config: AnalysisConfig = DEFAULT_CONFIG, store: TableStore | None = None
) -> DataFrame:
    """Right-venue lag and run statistics per stream, regime and direction, stored."""
    return AnalysisTables(spark, data_dir, config, store).right_metrics


def left_stream_metrics(
    spark: SparkSession, data_dir: str, config: AnalysisConfig = DEFAULT_CONFIG, store: TableStore | None = None
) -> DataFrame:
    """Stream metrics of the left venue."""
    return AnalysisTables(spark, data_dir, config, store).left_metrics


def stream_metrics_approx(
    spark: SparkSession, data_dir: str, config: AnalysisConfig = DEFAULT_CONFIG, store: TableStore | None = None
) -> DataFrame:
    """Right-venue stream metrics with bounded-error quantiles.

    Quantile columns come from percentile_approx summaries (rank error well
    inside 1% of the group); counts, sums, means and deviations are exact.
    """
    tables = AnalysisTables(spark, data_dir, config, store)
    # A run is a small group; exact medians keep the deviations exact.
    runs = ep.collapse_runs(tables.messages_of("right"), exact=True)
    return ep.stream_metrics(tables.right_timing, runs, config, exact=False)


def lag_summary(
    spark: SparkSession, data_dir: str, config: AnalysisConfig = DEFAULT_CONFIG, store: TableStore | None = None
) -> DataFrame:
    """Message count, rate and lag quantiles per stream and regime, both venues."""
    tables = AnalysisTables(spark, data_dir, config, store)
    tables.build("left_timing", "right_timing")
    return ep.lag_summary(tables.left_timing.unionByName(tables.right_timing), config)


def persistent_run_quantiles(
    spark: SparkSession, data_dir: str, config: AnalysisConfig = DEFAULT_CONFIG, store: TableStore | None = None
) -> DataFrame:
    """Spread of persistent right-venue run lengths across streams, stored."""
    return AnalysisTables(spark, data_dir, config, store).run_quantiles


def persistent_run_quantiles_approx(
    spark: SparkSession, data_dir: str, config: AnalysisConfig = DEFAULT_CONFIG, store: TableStore | None = None
) -> DataFrame:
    """Persistent run-length spread with approximate quantiles at both levels."""
    runs = AnalysisTables(spark, data_dir, config, store).right_episodes
    return ep.persistent_run_quantiles(runs, config, exact=False)


def metric_extraction_run(
    spark: SparkSession, data_dir: str, config: AnalysisConfig = DEFAULT_CONFIG, store: TableStore | None = None
) -> DataFrame:
    """Build and store every per-stream table of the right venue for the hour.

    Stores right_stream_timing, episode_messages, lag_episodes,
    stream_metrics and persistent_run_quantiles; each table is derived from
    the stored table before it.  Stored hours are replaced, so rerunning an
    hour leaves no duplicates.  Returns the stream metrics.
    """
    tables = AnalysisTables(spark, data_dir, config, store)
    tables.build("right_messages")
    tables.build("right_metrics", "run_quantiles")
    return tables.right_metrics
