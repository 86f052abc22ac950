"""Silences of a stream that exceed a multiple of its usual message gap.

Gaps inside a minute are found where the minute's receptions are; gaps between
minutes follow from the first and last reception of each.  So a late message
only changes its own minute.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lagscope.config import CALM, DEFAULT_CONFIG, HIGH, AnalysisConfig
from lagscope.functions.columns import micros_of, minute_bucket
from lagscope.operators.joins import bounded_broadcast
from lagscope.operators.sliced import plan_slices, previous_row
from lagscope.operators.timing import STREAM_KEYS

SILENCE_FACTOR = 10

# A silence inside the minute `event_time`, or the span from its first reception to its last.
GAP_SCHEMA = T.StructType(
    [
        *[T.StructField(k, T.StringType()) for k in STREAM_KEYS],
        T.StructField("event_time", T.TimestampType()),
        T.StructField("start_micro", T.LongType()),
        T.StructField("end_micro", T.LongType()),
        T.StructField("is_span", T.BooleanType()),
    ]
)


def silence_limits(
    cadence: DataFrame, config: AnalysisConfig = DEFAULT_CONFIG, factor: float = SILENCE_FACTOR
) -> DataFrame:
    """Longest ordinary silence per symbol and metric, for silences that start in [from_micro, to_micro)."""
    gap = F.col("q_d_arrival_p50")
    in_calm = F.col("regime") == CALM
    split = F.lit(config.regime_split_us)
    usable = cadence.where(F.col("regime").isin(CALM, HIGH)).where((gap > 0) & (gap < float("inf")))
    return usable.select(
        "symbol",
        "metric",
        F.when(~in_calm, split).alias("from_micro"),
        F.when(in_calm, split).alias("to_micro"),
        (factor * gap).alias("limit_micro"),
    ).distinct()


def _beyond_limit(silences: DataFrame, limits: DataFrame, length: Column) -> DataFrame:
    start = F.col("start_micro")
    applies = (F.col("from_micro").isNull() | (start >= F.col("from_micro"))) & (
        F.col("to_micro").isNull() | (start < F.col("to_micro"))
    )
    joined = silences.join(bounded_broadcast(limits), ["symbol", "metric"])
    return joined.where(applies & (length >= F.col("limit_micro"))).drop("from_micro", "to_micro")


def silences_by_minute(receptions: DataFrame, limits: DataFrame, config: AnalysisConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per stream and minute: its span and the silences inside it; event_time is the time of reception."""
    rows = receptions.select(*STREAM_KEYS, micros_of("event_time").alias("end_micro")).distinct()
    rows = rows.withColumn("event_time", minute_bucket(F.timestamp_micros("end_micro")))
    keys = [*STREAM_KEYS, "event_time"]
    rows, slice_col = plan_slices(rows, keys, "end_micro", config.slice_target_rows)
    gaps = previous_row(rows, keys, ["end_micro"], {"at": F.col("end_micro")}, slice_col)
    gaps = gaps.select(*keys, F.col("_prev")["at"].alias("start_micro"), "end_micro")
    inside = _beyond_limit(gaps, limits, F.col("end_micro") - F.col("start_micro")).withColumn("is_span", F.lit(False))
    spans = rows.groupBy(*keys).agg(
        F.min("end_micro").alias("start_micro"), F.max("end_micro").alias("end_micro"), F.lit(True).alias("is_span")
    )
    columns = GAP_SCHEMA.fieldNames()
    return inside.select(*columns).unionByName(spans.select(*columns))


def silence_alerts(gaps: DataFrame, limits: DataFrame, now_us: int) -> DataFrame:
    """Silences beyond the limit as known at `now_us`; one that still lasts has no end."""
    order = Window.partitionBy(*STREAM_KEYS).orderBy("event_time")
    between = gaps.where("is_span").select(
        *STREAM_KEYS, F.col("end_micro").alias("start_micro"), F.lead("start_micro").over(order).alias("end_micro")
    )
    silences = gaps.where("NOT is_span").select(*STREAM_KEYS, "start_micro", "end_micro").unionByName(between)
    length = F.coalesce("end_micro", F.lit(now_us)) - F.col("start_micro")
    return _beyond_limit(silences, limits, length).select(
        *STREAM_KEYS,
        F.col("start_micro").alias("silence_start_micro"),
        F.col("end_micro").alias("silence_end_micro"),
        length.alias("silence_micro"),
        "limit_micro",
    )
