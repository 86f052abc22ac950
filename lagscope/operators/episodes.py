"""Lag runs (episodes) and the statistics built on them.

A lag run is a maximal sequence of valid transitions of one stream-minute
whose lag change keeps one non-zero sign: -1 is compression (extraction
catching up), +1 is stretching.  Rows that are not valid transitions are
removed before runs are marked, so a run continues across a gap or a
resume.  A zero change ends a run and is removed only after numbering.
Both signs share one run counter, which restarts in every stream-minute.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lagscope.config import DEFAULT_CONFIG, VALID, AnalysisConfig
from lagscope.functions.columns import run_type, sign_of, ts_literal
from lagscope.functions.quantiles import quantile, quantiles
from lagscope.operators.grouped_quantiles import aggregate_with_quantiles
from lagscope.operators.sliced import SLICE, number_runs, plan_slices
from lagscope.operators.timing import MINUTE_US, STREAM_KEYS, TIMING_ORDER, with_minute

RUN_KEYS = STREAM_KEYS + ["minute_bucket", "run_id"]

EPISODE_MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("exchange", T.StringType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("metric", T.StringType()),
        T.StructField("regime", T.StringType()),
        T.StructField("minute_bucket", T.TimestampType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("run_sign", T.LongType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("run_type", T.StringType()),
        T.StructField("reception_time_micro", T.LongType()),
        T.StructField("extraction_time_micro", T.LongType()),
        T.StructField("sequence", T.LongType()),
        T.StructField("d_micro", T.LongType()),
        T.StructField("episode_size_micro", T.LongType()),
    ]
)

EPISODE_SCHEMA = T.StructType(
    [
        T.StructField("exchange", T.StringType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("metric", T.StringType()),
        T.StructField("minute_bucket", T.TimestampType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("regime", T.StringType()),
        T.StructField("run_sign", T.LongType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("run_length", T.LongType()),
        T.StructField("run_median_size_micro", T.DoubleType()),
        T.StructField("run_start_time", T.LongType()),
        T.StructField("run_end_time", T.LongType()),
    ]
)

STREAM_METRICS_SCHEMA = T.StructType(
    [
        T.StructField("exchange", T.StringType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("metric", T.StringType()),
        T.StructField("regime", T.StringType()),
        T.StructField("run_sign", T.LongType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("message_count", T.LongType()),
        T.StructField("message_rate_per_second", T.DoubleType()),
        T.StructField("median_d0_micro", T.DoubleType()),
        T.StructField("p95_d0_micro", T.DoubleType()),
        T.StructField("mean_d0_micro", T.DoubleType()),
        T.StructField("run_type", T.StringType()),
        T.StructField("episode_count", T.LongType()),
        T.StructField("median_run_length", T.DoubleType()),
        T.StructField("p95_run_length", T.DoubleType()),
        T.StructField("total_run_transitions", T.LongType()),
        T.StructField("persistent_run_transitions", T.LongType()),
        T.StructField("persistent_episode_count", T.LongType()),
        T.StructField("persistent_run_share", T.DoubleType()),
        T.StructField("median_persistent_run_size_micro", T.DoubleType()),
        T.StructField("std_persistent_run_size_micro", T.DoubleType()),
        T.StructField("median_non_persistent_run_size_micro", T.DoubleType()),
        T.StructField("std_non_persistent_run_size_micro", T.DoubleType()),
    ]
)

RUN_QUANTILE_SCHEMA = T.StructType(
    [
        T.StructField("regime", T.StringType()),
        T.StructField("run_sign", T.LongType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("persistent_run_length_p50_q05", T.DoubleType()),
        T.StructField("persistent_run_length_p50_q95", T.DoubleType()),
        T.StructField("persistent_run_length_p95_q05", T.DoubleType()),
        T.StructField("persistent_run_length_p95_q95", T.DoubleType()),
        T.StructField("n_streams", T.LongType()),
        T.StructField("persistent_episode_count", T.LongType()),
    ]
)

EPISODE_MESSAGE_CLUSTER = STREAM_KEYS + ["regime", "run_sign", "run_id"]
EPISODE_CLUSTER = STREAM_KEYS + ["regime", "run_sign"]
STREAM_METRICS_CLUSTER = STREAM_KEYS + ["regime", "run_sign"]
RUN_QUANTILE_CLUSTER = ["regime", "run_sign"]


def episode_messages(timing: DataFrame, config: AnalysisConfig = DEFAULT_CONFIG) -> DataFrame:
    """Each non-zero valid lag change with its direction, size and run number.

    A timing table that kept its minute (see classify_transitions) is numbered
    where it was timed, without counting and shuffling its rows again.
    """
    valid = timing.where(F.col("d_status") == VALID).where(F.col("d_micro").isNotNull())
    valid = valid.withColumn("run_sign", sign_of("d_micro"))
    if MINUTE_US in timing.columns:
        slice_col = SLICE if SLICE in timing.columns else None
    else:
        valid, slice_col = plan_slices(
            with_minute(valid, config), STREAM_KEYS + [MINUTE_US], "reception_time_micro", config.slice_target_rows
        )
    numbered = number_runs(
        valid,
        STREAM_KEYS + [MINUTE_US],
        TIMING_ORDER + ["event_time", "run_sign"],
        "run_sign",
        slice_col,
    )
    return numbered.where(F.col("run_sign") != 0).select(
        "exchange",
        "symbol",
        "metric",
        "regime",
        F.timestamp_micros(F.col(MINUTE_US)).alias("minute_bucket"),
        "event_time",
        "run_sign",
        "run_id",
        run_type("run_sign").alias("run_type"),
        "reception_time_micro",
        "extraction_time_micro",
        "sequence",
        "d_micro",
        F.abs("d_micro").alias("episode_size_micro"),
    )


def collapse_runs(messages: DataFrame, exact: bool = True) -> DataFrame:
    """One row per run: length in transitions, median size and reception span."""
    return messages.groupBy(*RUN_KEYS).agg(
        F.min("regime").alias("regime"),
        F.min("run_sign").alias("run_sign"),
        F.min("event_time").alias("event_time"),
        F.count(F.lit(1)).alias("run_length"),
        quantile("episode_size_micro", 0.5, exact).alias("run_median_size_micro"),
        F.min("reception_time_micro").alias("run_start_time"),
        F.max("reception_time_micro").alias("run_end_time"),
    ).select(*[f.name for f in EPISODE_SCHEMA.fields])


def lag_summary(timing: DataFrame, config: AnalysisConfig = DEFAULT_CONFIG, exact: bool = True) -> DataFrame:
    """Per stream and regime: first time, count, rate, median, p95, mean lag."""
    grouped = aggregate_with_quantiles(
        timing,
        STREAM_KEYS + ["regime"],
        {"_q": ("lag_micro", [0.5, 0.95])},
        F.min("event_time").alias("event_time"),
        F.count(F.lit(1)).alias("message_count"),
        F.avg("lag_micro").cast("double").alias("mean_d0_micro"),
        exact=exact and config.exact_quantiles,
    )
    return grouped.select(
        *STREAM_KEYS,
        "regime",
        "event_time",
        "message_count",
        (F.col("message_count").cast("double") / F.lit(float(config.regime_seconds))).alias("message_rate_per_second"),
        F.col("_q")[0].alias("median_d0_micro"),
        F.col("_q")[1].alias("p95_d0_micro"),
        "mean_d0_micro",
    )


def run_statistics(
    episodes: DataFrame, config: AnalysisConfig = DEFAULT_CONFIG, exact: bool = True
) -> DataFrame:
    """Per stream, regime and direction: run counts, lengths and sizes."""
    length = F.col("run_length")
    persistent = length >= config.persistent_min_length
    size = F.col("run_median_size_micro")
    runs = (
        episodes.where(F.col("run_sign").isin(-1, 1))
        .withColumn("_p_size", F.when(persistent, size))
        .withColumn("_np_size", F.when(~persistent, size))
    )
    grouped = aggregate_with_quantiles(
        runs,
        STREAM_KEYS + ["regime", "run_sign"],
        {"_len_q": ("run_length", [0.5, 0.95]), "_p_q": ("_p_size", [0.5]), "_np_q": ("_np_size", [0.5])},
        F.count(F.lit(1)).alias("episode_count"),
        F.sum(length).cast("long").alias("total_run_transitions"),
        F.sum(F.when(persistent, length).otherwise(F.lit(0))).cast("long").alias("persistent_run_transitions"),
        F.sum(F.when(persistent, F.lit(1)).otherwise(F.lit(0))).cast("long").alias("persistent_episode_count"),
        F.stddev_samp("_p_size").alias("std_persistent_run_size_micro"),
        F.stddev_samp("_np_size").alias("std_non_persistent_run_size_micro"),
        exact=exact and config.exact_quantiles,
    )
    return (
        grouped.withColumn("median_run_length", F.col("_len_q")[0])
        .withColumn("p95_run_length", F.col("_len_q")[1])
        .withColumn("median_persistent_run_size_micro", F.col("_p_q")[0])
        .withColumn("median_non_persistent_run_size_micro", F.col("_np_q")[0])
        .withColumn(
            "persistent_run_share",
            F.try_divide(
                F.col("persistent_run_transitions").cast("double"),
                F.col("total_run_transitions").cast("double"),
            ),
        )
        .drop("_len_q", "_p_q", "_np_q")
    )


def stream_metrics(
    timing: DataFrame,
    episodes: DataFrame,
    config: AnalysisConfig = DEFAULT_CONFIG,
    exact: bool = True,
) -> DataFrame:
    """Lag statistics per stream-regime, repeated on one row per run direction.

    A stream-regime without runs keeps one row whose run columns are NULL.
    Both inputs are aggregated before they are joined, so the join sees one
    row per stream, regime and direction.
    """
    lags = lag_summary(timing, config, exact)
    runs = run_statistics(episodes, config, exact)
    joined = lags.join(runs, on=STREAM_KEYS + ["regime"], how="left").withColumn(
        "run_type", run_type("run_sign")
    )
    return joined.select(*[f.name for f in STREAM_METRICS_SCHEMA.fields])


def persistent_run_quantiles(
    episodes: DataFrame, config: AnalysisConfig = DEFAULT_CONFIG, exact: bool = True
) -> DataFrame:
    """Spread across streams of persistent run lengths, per regime and sign.

    Per stream the p50 and p95 of persistent run lengths, then their 5% and
    95% quantiles over the streams that have persistent runs, each stream
    weighted equally.
    """
    exact = exact and config.exact_quantiles
    per_stream = (
        episodes.where(F.col("regime").isin("calm", "high"))
        .where(F.col("run_sign").isin(-1, 1))
        .where(F.col("run_length") >= config.persistent_min_length)
        .groupBy(*STREAM_KEYS, "regime", "run_sign")
        .agg(
            quantiles("run_length", [0.5, 0.95], exact).alias("_q"),
            F.count(F.lit(1)).alias("n_runs"),
        )
        .select(
            *STREAM_KEYS,
            "regime",
            "run_sign",
            F.col("_q")[0].alias("p50"),
            F.col("_q")[1].alias("p95"),
            "n_runs",
        )
    )
    return (
        per_stream.groupBy("regime", "run_sign")
        .agg(
            quantiles("p50", [0.05, 0.95], exact).alias("_a"),
            quantiles("p95", [0.05, 0.95], exact).alias("_b"),
            F.count(F.lit(1)).alias("n_streams"),
            F.sum("n_runs").cast("long").alias("persistent_episode_count"),
        )
        .select(
            "regime",
            "run_sign",
            ts_literal(config.start_us).alias("event_time"),
            F.col("_a")[0].alias("persistent_run_length_p50_q05"),
            F.col("_a")[1].alias("persistent_run_length_p50_q95"),
            F.col("_b")[0].alias("persistent_run_length_p95_q05"),
            F.col("_b")[1].alias("persistent_run_length_p95_q95"),
            "n_streams",
            "persistent_episode_count",
        )
    )
