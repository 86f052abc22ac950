"""What the choice of clock costs: repaired pairs, and price gaps that foretell a move."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lagscope.config import DEFAULT_CONFIG, AnalysisConfig
from lagscope.functions.columns import minute_bucket, strip_dashes
from lagscope.operators.asof import CLOCK_COLUMNS, EXTRACTION, RECEPTION, asof_pairs, pairing_rows
from lagscope.operators.grouped_quantiles import aggregate_with_quantiles
from lagscope.operators.joins import bounded_broadcast
from lagscope.operators.sliced import last_non_null, plan_slices

HORIZONS_MS = (1_000, 10_000, 60_000)
ROW_ID = "_row_id"


def without_usual_lag(rows: DataFrame) -> DataFrame:
    """Ticks whose extraction time is moved back by the symbol's usual lag.

    That is the median lag in the latest earlier minute that has one, so a
    live job could apply it too.
    """
    rows = rows.withColumn("_minute", minute_bucket("event_time"))
    lags = rows.withColumn("_lag", F.col("extraction_time_micro") - F.col("reception_time_micro"))
    medians = aggregate_with_quantiles(lags, ["symbol", "_minute"], {"_median": ("_lag", [0.5])})
    earlier = Window.partitionBy("symbol").orderBy("_minute").rowsBetween(Window.unboundedPreceding, -1)
    usual = F.coalesce(F.last(F.col("_median")[0], ignorenulls=True).over(earlier), F.lit(0)).cast("long")
    usual = medians.select("symbol", "_minute", usual.alias("_usual"))
    corrected = F.col("extraction_time_micro") - F.col("_usual")
    joined = rows.join(bounded_broadcast(usual), ["symbol", "_minute"])
    return joined.withColumn("extraction_time_micro", corrected).drop("_minute", "_usual")


def lag_corrected_pairing(left: DataFrame, right: DataFrame, config: AnalysisConfig = DEFAULT_CONFIG) -> DataFrame:
    """Pairs that the extraction clock changes, with and without the usual lag.

    left and right are the rows to pair; left has a stored ROW_ID, which takes
    the place of the sequence to follow a row through the three pairings.
    """
    left = left.withColumn("sequence", F.col(ROW_ID)).drop(ROW_ID)
    pairings = {
        "re": asof_pairs(left, right, RECEPTION, config),
        "ext": asof_pairs(left, right, EXTRACTION, config),
        "corrected": asof_pairs(without_usual_lag(left), without_usual_lag(right), EXTRACTION, config),
    }
    found = None
    for name, pairs in pairings.items():
        prices = pairs.where(F.col("right_value").isNotNull()).select(
            "left_sequence", "left_symbol", "regime", F.lit(name).alias("_by"), "right_value"
        )
        found = prices if found is None else found.unionByName(prices)
    price = lambda name: F.max(F.when(F.col("_by") == name, F.col("right_value"))).alias(name)
    compared = found.groupBy("left_sequence", "left_symbol", "regime").agg(*map(price, pairings))
    compared = compared.where(F.col("re").isNotNull() & F.col("ext").isNotNull() & F.col("corrected").isNotNull())
    by_ext, by_corrected = F.col("ext") != F.col("re"), F.col("corrected") != F.col("re")
    return compared.groupBy("left_symbol", "regime").agg(
        F.count(F.lit(1)).alias("compared"),
        F.count_if(by_ext).alias("mismatches_ext"),
        F.count_if(by_corrected).alias("mismatches_corrected"),
        F.count_if(by_ext & ~by_corrected).alias("repaired"),
        F.count_if(by_corrected & ~by_ext).alias("spoiled"),
    )


def _is_price(value: str) -> Column:
    return (F.col(value) > 0) & (F.col(value) < float("inf"))


def signal_outcomes(
    pairs: DataFrame,
    right_ticks: DataFrame,
    clock: str,
    config: AnalysisConfig = DEFAULT_CONFIG,
    horizons_ms: Sequence[int] = HORIZONS_MS,
) -> DataFrame:
    """How the right price moves after each price gap found on one clock.

    A gap is followed to `horizons_ms` after the left message; gaps whose horizon
    ends after the pairing range are left out.  Gaps at their horizon and right
    prices form one ordered stream per market, which carries the latest price.
    """
    own = CLOCK_COLUMNS[clock]
    other = CLOCK_COLUMNS[EXTRACTION if clock == RECEPTION else RECEPTION]
    gaps = pairs.where(_is_price("left_value") & _is_price("right_value") & (F.col("left_value") != F.col("right_value")))
    horizon = F.explode(F.array(*[F.lit(h).cast("long") for h in horizons_ms])).alias("horizon_ms")
    gaps = gaps.select("*", horizon).select(
        "normalized_symbol", "left_symbol", "regime", "horizon_ms", "left_value", "right_value",
        (F.col(f"left_{own}") + F.col("horizon_ms") * 1000).alias("_at"), F.lit(1).alias("_side"),
    ).where(F.col("_at") < config.pairing_end_us)
    prices = pairing_rows(right_ticks, config).where(_is_price("value") & F.col(own).isNotNull())
    prices = prices.select(
        strip_dashes("symbol").alias("normalized_symbol"), F.col(own).alias("_at"), F.lit(0).alias("_side"),
        F.col("sequence").alias("_sequence"), F.col(other).alias("_other"), F.col("value").alias("_price"),
    )
    rows, slice_col = plan_slices(
        gaps.unionByName(prices, allowMissingColumns=True), ["normalized_symbol"], "_at", config.slice_target_rows
    )
    order = ["_at", "_side", "_sequence", "_other", "_price"]
    later = last_non_null(rows, ["normalized_symbol"], order, F.col("_price"), slice_col, "_later").where("_side = 1")
    above = F.when(F.col("left_value") > F.col("right_value"), 1).otherwise(-1)
    move = F.signum(F.col("_later") - F.col("right_value")) * above
    gain = F.avg(10_000 * F.log10(F.col("_later") / F.col("right_value")) * above)
    return later.groupBy("left_symbol", "regime", "horizon_ms").agg(
        F.count(F.lit(1)).alias("signals"),
        F.count_if(move > 0).alias("closed"),
        F.count_if(move < 0).alias("opened"),
        F.count_if(move == 0).alias("unmoved"),
        F.when(F.abs(gain) < 1e-9, 0.0).otherwise(gain).alias("mean_gain_bps"),
    ).select(F.lit("re" if clock == RECEPTION else "ext").alias("clock"), "*")
