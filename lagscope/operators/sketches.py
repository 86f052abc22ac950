"""Mergeable quantile summaries that are stored and rolled up.

A KLL sketch per (group, minute) or (group, hour) is small (bounded by the
sketch size, whatever the rows) and sketches of any set of minutes or hours
merge into a sketch of their union with the same rank-error bound.  Stored
summaries therefore answer quantiles over any time range without reading
the rows again.

The sketch size k = 1000 keeps the normalized rank error near 0.3%, well
inside 1%.  Sketches are exact while they hold fewer than k values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lagscope.functions.columns import floor_time, minute_bucket
from lagscope.functions.quantiles import DECILES
from lagscope.operators.timing import STREAM_KEYS

SKETCH_K = 1000


def _quantiles(sketch: str, count: str, ps: list[float]) -> Column:
    """Quantiles at ranks ps from a sketch, NULL for a group without values."""
    ranks = F.array(*[F.lit(float(p)) for p in ps])
    return F.when(F.col(count) > 0, F.kll_sketch_get_quantile_bigint(F.col(sketch), ranks)).cast("array<double>")


def lag_sketches_by_minute(timing: DataFrame, k: int = SKETCH_K) -> DataFrame:
    """One row per stream, regime and minute: row count and a lag sketch."""
    return timing.groupBy(*STREAM_KEYS, "regime", minute_bucket("event_time").alias("event_time")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.kll_sketch_agg_bigint("lag_micro", k).alias("lag_sketch"),
    )


def rollup_lag_sketches(sketches: DataFrame) -> DataFrame:
    """Exact counts and sketch quantiles per stream and regime over the stored minutes."""
    merged = sketches.groupBy(*STREAM_KEYS, "regime").agg(
        F.sum("rows").cast("long").alias("message_count"),
        F.kll_merge_agg_bigint("lag_sketch").alias("_s"),
    )
    return merged.select(
        *STREAM_KEYS,
        "regime",
        "message_count",
        _quantiles("_s", "message_count", [0.5, 0.95]).alias("_q"),
    ).select(
        *STREAM_KEYS,
        "regime",
        "message_count",
        F.col("_q")[0].alias("median_d0_micro"),
        F.col("_q")[1].alias("p95_d0_micro"),
    )


RELATIVE_GROUP = ["left_symbol", "metric", "regime"]


def relative_sketches_by_hour(weighted_relative: DataFrame, k: int = SKETCH_K) -> DataFrame:
    """Per hour, left symbol, metric and regime: value counts and sketches of both differences."""
    return weighted_relative.groupBy(floor_time("event_time", 3_600_000_000).alias("event_time"), *RELATIVE_GROUP).agg(
        F.count("d_lag_micro").alias("n_lag"),
        F.count("d_d_micro").alias("n_d"),
        F.kll_sketch_agg_bigint("d_lag_micro", k).alias("lag_sketch"),
        F.kll_sketch_agg_bigint("d_d_micro", k).alias("d_sketch"),
    )


def merge_relative_sketches(hourly: DataFrame) -> DataFrame:
    """Deciles of both differences per symbol, metric and regime over all stored hours."""
    merged = hourly.groupBy(*RELATIVE_GROUP).agg(
        F.sum("n_lag").alias("n_lag"),
        F.sum("n_d").alias("n_d"),
        F.kll_merge_agg_bigint("lag_sketch").alias("_a"),
        F.kll_merge_agg_bigint("d_sketch").alias("_b"),
    )
    a = _quantiles("_a", "n_lag", DECILES)
    b = _quantiles("_b", "n_d", DECILES)
    return merged.select(*RELATIVE_GROUP, a.alias("_qa"), b.alias("_qb")).select(
        *RELATIVE_GROUP,
        *[F.col("_qa")[k - 1].alias(f"d_lag_micro_d{k}") for k in range(1, 10)],
        *[F.col("_qb")[k - 1].alias(f"d_d_micro_d{k}") for k in range(1, 10)],
    )
