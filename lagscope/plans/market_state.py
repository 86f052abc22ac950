"""Jobs on what each clock says about a market, over the tick tables of one data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lagscope.config import DEFAULT_CONFIG, AnalysisConfig
from lagscope.operators import clock_effects, order_inversions
from lagscope.operators import market_state as market
from lagscope.operators.asof import EXTRACTION, RECEPTION, pairing_rows
from lagscope.plans.inputs import left_ticks, right_ticks, store_for
from lagscope.plans.tables import AnalysisTables
from lagscope.sources.store import TableStore


def market_state_by_clock(spark: SparkSession, data_dir: str, config: AnalysisConfig = DEFAULT_CONFIG) -> DataFrame:
    """Latest spread, imbalance and opposite price at every left mid price, on each clock."""
    return market.market_state(left_ticks(spark, data_dir), right_ticks(spark, data_dir), config)


def crossed_market_windows(
    spark: SparkSession, data_dir: str, config: AnalysisConfig = DEFAULT_CONFIG, store: TableStore | None = None
) -> DataFrame:
    """Periods of crossed quotes on each clock, and whether the other clock confirms them."""
    crossed = market.crossings(market_state_by_clock(spark, data_dir, config))
    path = store_for(spark, store, "market-state").path("crossings")
    # Read several times below: to plan the slices, for the runs and to confirm them.
    crossed.write.mode("overwrite").parquet(path)
    return market.crossed_windows(spark.read.schema(crossed.schema).parquet(path), config)


def lead_lag_by_clock(spark: SparkSession, data_dir: str, config: AnalysisConfig = DEFAULT_CONFIG) -> DataFrame:
    """Correlation of the venues' returns at offsets up to one second, on each clock."""
    return market.lead_lag(left_ticks(spark, data_dir), right_ticks(spark, data_dir), config)


def venue_order_inversions(
    spark: SparkSession, data_dir: str, config: AnalysisConfig = DEFAULT_CONFIG, store: TableStore | None = None
) -> DataFrame:
    """How often two venues' messages of a market were extracted in the opposite order to their arrival."""
    tables = AnalysisTables(spark, data_dir, config, store)
    tables.build("left_timing", "right_timing")
    return order_inversions.venue_order_inversions(tables.left_timing, tables.right_timing, config)


def lag_corrected_pairing(
    spark: SparkSession, data_dir: str, config: AnalysisConfig = DEFAULT_CONFIG, store: TableStore | None = None
) -> DataFrame:
    """Whether taking off the usual lag restores the pairs of the reception clock, per market and regime."""
    left = pairing_rows(left_ticks(spark, data_dir), config)
    numbered = left.withColumn(clock_effects.ROW_ID, F.monotonically_increasing_id())
    path = store_for(spark, store, "clock-effects").path("left_prices")
    # Stored, as a number computed again after a failure could fall on another row.
    numbered.write.mode("overwrite").parquet(path)
    left = spark.read.schema(numbered.schema).parquet(path)
    return clock_effects.lag_corrected_pairing(left, pairing_rows(right_ticks(spark, data_dir), config), config)


def signal_outcome_by_clock(
    spark: SparkSession, data_dir: str, config: AnalysisConfig = DEFAULT_CONFIG, store: TableStore | None = None
) -> DataFrame:
    """Whether the price gap between the venues foretells the right venue's next move, on each clock."""
    tables = AnalysisTables(spark, data_dir, config, store)
    tables.build("pairs_re", "pairs_ext")
    by_reception = clock_effects.signal_outcomes(tables.pairs_re, tables.right_ticks, RECEPTION, config)
    return by_reception.unionByName(
        clock_effects.signal_outcomes(tables.pairs_ext, tables.right_ticks, EXTRACTION, config)
    )
