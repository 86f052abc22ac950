"""Report jobs over the derived tables of one data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lagscope.config import DEFAULT_CONFIG, AnalysisConfig
from lagscope.operators import reports as rp
from lagscope.operators.asof import RECEPTION, pairs
from lagscope.operators.episodes import lag_summary as summarize_lags
from lagscope.operators.timing import stream_timing
from lagscope.plans.inputs import LEFT_TABLE, RIGHT_TABLE
from lagscope.plans.tables import AnalysisTables
from lagscope.sources.store import TableStore


def _tables(spark, data_dir, config, store, *needed: str) -> AnalysisTables:
    tables = AnalysisTables(spark, data_dir, config, store)
    if needed:
        tables.build(*needed)
    return tables


def pairing_coverage(
    spark: SparkSession, data_dir: str, config: AnalysisConfig = DEFAULT_CONFIG, store: TableStore | None = None
) -> DataFrame:
    """Left messages present and matched on each clock, per symbol and regime."""
    t = _tables(spark, data_dir, config, store, "pairs_re", "pairs_ext")
    return rp.pairing_coverage(t.pairs_re, t.pairs_ext, config)


def chunk_reach_effect(
    spark: SparkSession, data_dir: str, config: AnalysisConfig = DEFAULT_CONFIG, store: TableStore | None = None
) -> DataFrame:
    """How the 30-60 s chunk reach changes reception-clock matches."""
    t = _tables(spark, data_dir, config, store)
    unbounded = pairs(t.left_ticks, t.right_ticks, RECEPTION, config, chunked=False)
    return rp.chunk_reach_effect(t.pairs_re, unbounded)


def tie_multiplicity(
    spark: SparkSession, data_dir: str, config: AnalysisConfig = DEFAULT_CONFIG, store: TableStore | None = None
) -> DataFrame:
    """Left rows that keeping every tied right row would multiply."""
    t = _tables(spark, data_dir, config, store)
    all_ties = pairs(t.left_ticks, t.right_ticks, RECEPTION, config, ties="all")
    return rp.tie_multiplicity(t.pairs_re, all_ties)


def pair_age_quantiles(
    spark: SparkSession, data_dir: str, config: AnalysisConfig = DEFAULT_CONFIG, store: TableStore | None = None
) -> DataFrame:
    """Staleness of the matched right quote on each clock."""
    t = _tables(spark, data_dir, config, store, "pairs_re", "pairs_ext")
    return rp.pair_age_quantiles(t.pairs_re, t.pairs_ext, config)


def clock_effect_summary(
    spark: SparkSession, data_dir: str, config: AnalysisConfig = DEFAULT_CONFIG, store: TableStore | None = None
) -> DataFrame:
    """How often and how much the pairing clock changes the matched price."""
    return rp.clock_effect_summary(_tables(spark, data_dir, config, store).comparison, config)


def dislocation_by_minute(
    spark: SparkSession, data_dir: str, config: AnalysisConfig = DEFAULT_CONFIG, store: TableStore | None = None
) -> DataFrame:
    """Minute series of price gaps, mismatch and flip rates per left symbol."""
    return rp.dislocation_by_minute(_tables(spark, data_dir, config, store).dislocation)


def mismatch_by_lag_decile(
    spark: SparkSession, data_dir: str, config: AnalysisConfig = DEFAULT_CONFIG, store: TableStore | None = None
) -> DataFrame:
    """Mismatch and flip rates by decile of the cross-venue lag difference."""
    return rp.mismatch_by_lag_decile(_tables(spark, data_dir, config, store).dislocation, config)


def top_dislocations(
    spark: SparkSession, data_dir: str, config: AnalysisConfig = DEFAULT_CONFIG, store: TableStore | None = None
) -> DataFrame:
    """Per left symbol, the twenty pairs the clock choice moved the most."""
    return rp.top_dislocations(_tables(spark, data_dir, config, store).dislocation)


def freshness_pass_rate(
    spark: SparkSession, data_dir: str, config: AnalysisConfig = DEFAULT_CONFIG, store: TableStore | None = None
) -> DataFrame:
    """Share of compared pairs that meet the cadence freshness limits."""
    t = _tables(spark, data_dir, config, store, "relative")
    return rp.freshness_pass_rate(t.comparison, t.relative, t.cadence, config)


def mismatch_by_run_type(
    spark: SparkSession, data_dir: str, config: AnalysisConfig = DEFAULT_CONFIG, store: TableStore | None = None
) -> DataFrame:
    """Mismatch and flip rates while the right lag compresses or stretches."""
    return rp.mismatch_by_run_type(_tables(spark, data_dir, config, store).mismatch_by_episode)


def cadence_check(
    spark: SparkSession, data_dir: str, config: AnalysisConfig = DEFAULT_CONFIG, store: TableStore | None = None
) -> DataFrame:
    """Supplied cadence against cadence measured in the right ticks."""
    t = _tables(spark, data_dir, config, store)
    return rp.cadence_check(t.cadence, t.measured_cadence())


def minute_lag_profile(
    spark: SparkSession, data_dir: str, config: AnalysisConfig = DEFAULT_CONFIG, store: TableStore | None = None
) -> DataFrame:
    """Per stream and minute on both venues: counts, lag quantiles, statuses."""
    t = _tables(spark, data_dir, config, store, "left_timing", "right_timing")
    return rp.minute_lag_profile(t.left_timing.unionByName(t.right_timing), config)


def negative_lag_share(
    spark: SparkSession, data_dir: str, config: AnalysisConfig = DEFAULT_CONFIG, store: TableStore | None = None
) -> DataFrame:
    """How often extraction precedes reception, per stream and regime."""
    t = _tables(spark, data_dir, config, store)
    return rp.negative_lag_share(t.left_ticks.unionByName(t.right_ticks), config)


def sequence_continuity(
    spark: SparkSession, data_dir: str, config: AnalysisConfig = DEFAULT_CONFIG, store: TableStore | None = None
) -> DataFrame:
    """Transition statuses, missing messages and backward steps per stream-regime."""
    t = _tables(spark, data_dir, config, store)
    timing = stream_timing(t.left_ticks, config, keep_gaps=True).unionByName(
        stream_timing(t.right_ticks, config, keep_gaps=True)
    )
    return rp.sequence_continuity(timing)


def extraction_stalls(
    spark: SparkSession, data_dir: str, config: AnalysisConfig = DEFAULT_CONFIG, store: TableStore | None = None
) -> DataFrame:
    """Periods where a stream's lag stays at or above the stall threshold."""
    t = _tables(spark, data_dir, config, store, "left_timing", "right_timing")
    return rp.extraction_stalls(t.left_timing.unionByName(t.right_timing), config)


def run_length_histogram(
    spark: SparkSession, data_dir: str, config: AnalysisConfig = DEFAULT_CONFIG, store: TableStore | None = None
) -> DataFrame:
    """Distribution of lag-run lengths per venue, regime and direction."""
    t = _tables(spark, data_dir, config, store, "left_episodes", "right_episodes")
    return rp.run_length_histogram(t.left_episodes.unionByName(t.right_episodes))


def regime_lag_contrast(
    spark: SparkSession, data_dir: str, config: AnalysisConfig = DEFAULT_CONFIG, store: TableStore | None = None
) -> DataFrame:
    """How lag and message rate change from the calm to the high half-hour."""
    t = _tables(spark, data_dir, config, store, "left_timing", "right_timing")
    return rp.regime_lag_contrast(summarize_lags(t.left_timing.unionByName(t.right_timing), config))


def venue_lag_comparison(
    spark: SparkSession, data_dir: str, config: AnalysisConfig = DEFAULT_CONFIG, store: TableStore | None = None
) -> DataFrame:
    """Both venues' counts and median lags per market, metric and regime."""
    t = _tables(spark, data_dir, config, store, "left_timing", "right_timing")
    return rp.venue_lag_comparison(t.left_timing, t.right_timing, config)


def venue_symbol_coverage(
    spark: SparkSession, data_dir: str, config: AnalysisConfig = DEFAULT_CONFIG, store: TableStore | None = None
) -> DataFrame:
    """Markets traded on one venue only or on both."""
    t = _tables(spark, data_dir, config, store)
    return rp.venue_symbol_coverage(t.left_ticks, t.right_ticks)


def stream_inventory(
    spark: SparkSession, data_dir: str, config: AnalysisConfig = DEFAULT_CONFIG, store: TableStore | None = None
) -> DataFrame:
    """Size, span, sequence range and excluded rows of every stream."""
    t = _tables(spark, data_dir, config, store)
    return rp.stream_inventory(t.left_ticks.unionByName(t.right_ticks), config)


def _tagged(t: AnalysisTables) -> DataFrame:
    return rp.with_source(t.left_ticks, LEFT_TABLE).unionByName(rp.with_source(t.right_ticks, RIGHT_TABLE))


def duplicate_ticks(
    spark: SparkSession, data_dir: str, config: AnalysisConfig = DEFAULT_CONFIG, store: TableStore | None = None
) -> DataFrame:
    """Exactly repeated rows in both raw tables, with their copy counts."""
    return rp.duplicate_ticks(_tagged(_tables(spark, data_dir, config, store)))


def resent_messages(
    spark: SparkSession, data_dir: str, config: AnalysisConfig = DEFAULT_CONFIG, store: TableStore | None = None
) -> DataFrame:
    """Messages received more than once at different times."""
    return rp.resent_messages(_tagged(_tables(spark, data_dir, config, store)))


def lag_stall_summary(
    spark: SparkSession, data_dir: str, config: AnalysisConfig = DEFAULT_CONFIG, store: TableStore | None = None
) -> DataFrame:
    """Number, length and depth of extraction stalls per stream and regime, both venues."""
    t = _tables(spark, data_dir, config, store, "left_timing", "right_timing")
    return rp.lag_stall_summary(rp.extraction_stalls(t.left_timing.unionByName(t.right_timing), config), config)


def pair_match_churn(
    spark: SparkSession, data_dir: str, config: AnalysisConfig = DEFAULT_CONFIG, store: TableStore | None = None
) -> DataFrame:
    """How often consecutive left messages change right match on each clock, per market and minute."""
    return rp.pair_match_churn(_tables(spark, data_dir, config, store).comparison, config)
