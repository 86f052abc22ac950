"""Cross-venue comparison of the two pairings and of the venues' timing.

Every join here is an equi-join on message-level keys (a left message's
sequence or clock), so a busy market spreads over all tasks.  Left messages
without a right match get keys of their own instead of sharing NULL.  Only the per-stream cadence
table is broadcast, behind a row-count check.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lagscope.config import DEFAULT_CONFIG, MID_PRICE, VALID, AnalysisConfig
from lagscope.functions.columns import (
    dislocation_bps,
    floor_time,
    label_regime,
    log10_ratio,
    mismatch_flag,
    sign_flip_product,
    sign_flip_ratio,
    strip_dashes,
)
from lagscope.functions.quantiles import DECILES
from lagscope.operators.asof import (
    BLOCK_KEYS,
    EXTRACTION,
    RECEPTION,
    asof_pairs,
    block_of,
    chunk_of,
    paired_on_both_clocks,
    pairing_rows,
)
from lagscope.operators.grouped_quantiles import aggregate_with_quantiles
from lagscope.operators.joins import bounded_broadcast

COMPARISON_KEY = ["normalized_symbol", "regime", "metric", "left_symbol", "left_sequence"]
LEFT_MESSAGE_KEY = [
    "left_symbol",
    "regime",
    "metric",
    "left_reception_time_micro",
    "left_extraction_time_micro",
]

COMPARISON_SCHEMA = T.StructType(
    [
        T.StructField("event_time", T.TimestampType()),
        T.StructField("normalized_symbol", T.StringType()),
        T.StructField("regime", T.StringType()),
        T.StructField("metric", T.StringType()),
        T.StructField("left_symbol", T.StringType()),
        T.StructField("left_sequence", T.LongType()),
        T.StructField("left_reception_time_micro", T.LongType()),
        T.StructField("left_extraction_time_micro", T.LongType()),
        T.StructField("left_value_re", T.DoubleType()),
        T.StructField("left_value_ext", T.DoubleType()),
        T.StructField("right_reception_time_micro", T.LongType()),
        T.StructField("right_extraction_time_micro", T.LongType()),
        T.StructField("right_value_re", T.DoubleType()),
        T.StructField("right_value_ext", T.DoubleType()),
        T.StructField("right_sequence_re", T.LongType()),
        T.StructField("right_sequence_ext", T.LongType()),
    ]
)

RELATIVE_SCHEMA = T.StructType(
    [
        T.StructField("event_time", T.TimestampType()),
        T.StructField("regime", T.StringType()),
        T.StructField("metric", T.StringType()),
        T.StructField("left_symbol", T.StringType()),
        T.StructField("left_reception_time_micro", T.LongType()),
        T.StructField("left_extraction_time_micro", T.LongType()),
        T.StructField("left_lag_micro", T.LongType()),
        T.StructField("right_lag_micro", T.LongType()),
        T.StructField("left_d_micro", T.LongType()),
        T.StructField("right_d_micro", T.LongType()),
        T.StructField("d_lag_micro", T.LongType()),
        T.StructField("d_d_micro", T.LongType()),
    ]
)
RELATIVE_COLUMNS = [f.name for f in RELATIVE_SCHEMA.fields]

DISLOCATION_COLUMNS = [
    "event_time",
    "left_symbol",
    "regime",
    "left_sequence",
    "right_value_re",
    "right_value_ext",
    "left_reception_time_micro",
    "left_extraction_time_micro",
    "is_mismatch",
    "mid_price_dislocation_bps_re",
    "mid_price_dislocation_bps_ext",
    "error_bps",
    "sign_flip",
    "d_lag_micro",
    "d_d_micro",
    "left_lag_micro",
    "right_lag_micro",
    "left_d_micro",
    "right_d_micro",
    "q_d_arrival_p50",
    "q_d_extraction_p50",
]

MISMATCH_EPISODE_COLUMNS = [
    "event_time",
    "left_symbol",
    "right_symbol",
    "left_sequence",
    "regime",
    "left_reception_time_micro",
    "left_extraction_time_micro",
    "left_value_re",
    "left_value_ext",
    "right_reception_time_micro",
    "right_extraction_time_micro",
    "right_value_re",
    "right_value_ext",
    "right_sequence_re",
    "right_sequence_ext",
    "is_mismatch",
    "sign_flip",
    "run_id",
    "minute_bucket",
    "run_length",
    "run_median_size_micro",
    "run_sign",
]

# Left sequences counted together when looking for those that recur much later.
SEQUENCES_A_RANGE = 64
# With more of those, the two pairings are joined as a whole.
MAX_KEYS_APART = 10_000

DECILE_COLUMNS = [f"d_lag_micro_d{k}" for k in range(1, 10)] + [f"d_d_micro_d{k}" for k in range(1, 10)]

COMPARISON_CLUSTER = ["normalized_symbol", "regime", "metric"]
RELATIVE_CLUSTER = ["left_symbol"]
DECILE_CLUSTER = ["left_symbol", "metric", "regime"]
DISLOCATION_CLUSTER = ["left_symbol", "regime"]


def clock_comparison(by_reception: DataFrame, by_extraction: DataFrame) -> DataFrame:
    """Both pairings of each left message side by side (full outer join).

    Keys with a NULL left sequence are left out.  A key with a rows in one
    pairing and b in the other yields max(a, 1) x max(b, 1) rows.
    """
    re = by_reception.where(F.col("left_sequence").isNotNull()).select(
        *COMPARISON_KEY,
        F.col("event_time").alias("_t_re"),
        "left_reception_time_micro",
        F.col("left_value").alias("left_value_re"),
        "right_reception_time_micro",
        F.col("right_value").alias("right_value_re"),
        F.col("right_sequence").alias("right_sequence_re"),
    )
    ext = by_extraction.where(F.col("left_sequence").isNotNull()).select(
        *COMPARISON_KEY,
        F.col("event_time").alias("_t_ext"),
        "left_extraction_time_micro",
        F.col("left_value").alias("left_value_ext"),
        "right_extraction_time_micro",
        F.col("right_value").alias("right_value_ext"),
        F.col("right_sequence").alias("right_sequence_ext"),
    )
    joined = re.join(ext, on=COMPARISON_KEY, how="full")
    return joined.withColumn("event_time", F.coalesce("_t_re", "_t_ext")).select(
        *[f.name for f in COMPARISON_SCHEMA.fields]
    )


def _keys_in_several_blocks(left: DataFrame, config: AnalysisConfig) -> DataFrame:
    """Market, regime and sequence of left messages that recur in another block of chunks.

    Ranges of SEQUENCES_A_RANGE sequences within one block are settled by a
    small count, so only messages in the other ranges are shuffled.
    """
    rows = left.where(F.col("sequence").isNotNull()).select(
        F.col("symbol").alias("left_symbol"),
        label_regime("event_time", config).alias("regime"),
        F.col("sequence").alias("left_sequence"),
        F.floor(F.col("sequence") / SEQUENCES_A_RANGE).alias("_range"),
        block_of(chunk_of(config)).alias("_at"),
    )

    def spread(df: DataFrame, *keys: str) -> DataFrame:
        found = df.groupBy(*keys).agg(F.min("_at").alias("_first"), F.max("_at").alias("_last"))
        return found.where("_first < _last").select(*keys)

    ranges = spread(rows, "left_symbol", "regime", "_range")
    near_edges = rows.join(bounded_broadcast(ranges), on=ranges.columns, how="left_semi")
    return spread(near_edges, "left_symbol", "regime", "left_sequence")


def clock_comparison_of_ticks(left: DataFrame, right: DataFrame, config: AnalysisConfig = DEFAULT_CONFIG) -> DataFrame:
    """`clock_comparison` of the pairs of two tick tables, which need not be stored.

    Both pairings hold the same left messages, and those with equal keys are
    nearly always close in time.  They are put side by side where they were
    paired, without shuffling them again.  Only keys that recur further away
    are joined.
    """
    left, right = pairing_rows(left, config), pairing_rows(right, config)

    def joined(left: DataFrame, right: DataFrame, config: AnalysisConfig = config) -> DataFrame:
        return clock_comparison(*[asof_pairs(left, right, clock, config) for clock in (RECEPTION, EXTRACTION)])

    apart = _keys_in_several_blocks(left, config)
    keys = apart.limit(MAX_KEYS_APART + 1).collect()
    paired = paired_on_both_clocks(left, right, config) if len(keys) <= MAX_KEYS_APART else None
    if paired is None:
        return joined(left, right)

    here = paired.where(F.col("_seq").isNotNull()).select(
        *BLOCK_KEYS,
        "event_time",
        label_regime("event_time", config).alias("regime"),
        "metric",
        F.col("normalized_symbol").alias("left_symbol"),
        F.col("_seq").alias("left_sequence"),
        F.col("reception_time_micro").alias("left_reception_time_micro"),
        F.col("_value").alias("left_value_re"),
        F.col("_re")["clock"].alias("right_reception_time_micro"),
        F.col("_re")["value"].alias("right_value_re"),
        F.col("_re")["seq"].alias("right_sequence_re"),
        F.struct(
            F.col("extraction_time_micro").alias("left_extraction_time_micro"),
            F.col("_value").alias("left_value_ext"),
            F.col("_ext")["clock"].alias("right_extraction_time_micro"),
            F.col("_ext")["value"].alias("right_value_ext"),
            F.col("_ext")["seq"].alias("right_sequence_ext"),
        ).alias("_by_extraction"),
    )
    columns = [f.name for f in COMPARISON_SCHEMA.fields]
    apart = left.sparkSession.createDataFrame(keys, apart.schema)
    if keys:
        here = here.join(F.broadcast(apart), on=apart.columns, how="left_anti")
    equal = Window.partitionBy(*BLOCK_KEYS, "regime", "metric", "left_sequence")
    here = here.withColumn("_by_extraction", F.collect_list("_by_extraction").over(equal))
    here = here.withColumn("_by_extraction", F.explode("_by_extraction")).select("*", "_by_extraction.*").select(*columns)
    if not keys:
        return here

    key = [F.col("symbol").alias("left_symbol"), label_regime("event_time", config).alias("regime")]
    far = left.select("*", *key, F.col("sequence").alias("left_sequence"))
    far = far.join(F.broadcast(apart), on=apart.columns, how="left_semi").select(*left.columns)
    # Right messages of the chunks that these left messages can see.
    chunk = chunk_of(config).cast("long")
    seen = far.select(F.col("symbol").alias("_market"), F.explode(F.array(chunk - 1, chunk)).alias("_chunk")).distinct()
    near = right.select("*", strip_dashes("symbol").alias("_market"), chunk.alias("_chunk"))
    near = near.join(F.broadcast(seen), on=["_market", "_chunk"], how="left_semi").select(*right.columns)
    # No chunk is too large for one task, so these few rows are not counted again.
    return here.unionByName(joined(far, near, replace(config, slice_target_rows=None)))


def relative_timing(comparison: DataFrame, left_timing: DataFrame, right_timing: DataFrame) -> DataFrame:
    """Lag and lag change of each compared left message and its reception match.

    The right side always attaches through the reception-clock match.  Only
    mid prices are compared, so other metrics stay out of the joins.
    """
    left = left_timing.where(F.col("metric") == MID_PRICE).select(
        "metric",
        F.col("symbol").alias("left_symbol"),
        F.col("reception_time_micro").alias("left_reception_time_micro"),
        F.col("lag_micro").alias("left_lag_micro"),
        F.col("d_micro").alias("left_d_micro"),
    )
    right = right_timing.where(F.col("metric") == MID_PRICE).select(
        "metric",
        strip_dashes("symbol").alias("left_symbol"),
        F.col("reception_time_micro").alias("_match"),
        F.col("lag_micro").alias("right_lag_micro"),
        F.col("d_micro").alias("right_d_micro"),
    )
    joined = (
        comparison.join(left, on=["metric", "left_symbol", "left_reception_time_micro"], how="left")
        # Clocks are positive: a negative key matches nothing and spreads the rows.
        .withColumn("_match", F.coalesce("right_reception_time_micro", -F.col("left_reception_time_micro")))
        .join(right, on=["metric", "left_symbol", "_match"], how="left")
        .withColumn("d_lag_micro", F.col("left_lag_micro") - F.col("right_lag_micro"))
        .withColumn("d_d_micro", F.col("left_d_micro") - F.col("right_d_micro"))
    )
    return joined.select(*RELATIVE_COLUMNS)


def weighted_relative(relative: DataFrame, comparison: DataFrame | None) -> DataFrame:
    """Relative rows, each repeated once per equal comparison row (at least once).

    Comparison rows are counted per left-message key before the join, so
    the join sees one row per key.
    """
    if comparison is None:
        return relative
    weights = comparison.groupBy(*LEFT_MESSAGE_KEY).agg(F.count(F.lit(1)).alias("_w"))
    return (
        relative.join(weights, on=LEFT_MESSAGE_KEY, how="left")
        .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.coalesce(F.col("_w"), F.lit(1)))))
        .drop("_w", "_copy")
    )


def relative_deciles(
    relative: DataFrame,
    comparison: DataFrame | None,
    config: AnalysisConfig = DEFAULT_CONFIG,
    exact: bool = True,
    keep: Callable[[DataFrame, str], DataFrame] = lambda df, name: df,
) -> DataFrame:
    """Hourly deciles of the lag and lag-change differences per symbol, metric, regime.

    `keep` stores a result under a name and gives it back (see
    TableStore.keep); without it, each pass of the quantiles joins the weights
    again.
    """
    hour = floor_time("event_time", 3_600_000_000).alias("_hour")
    rows = weighted_relative(relative, comparison)
    rows = keep(rows.select(hour, "left_symbol", "metric", "regime", "d_lag_micro", "d_d_micro"), "weighted_differences")
    agg = aggregate_with_quantiles(
        rows,
        ["_hour", "left_symbol", "metric", "regime"],
        {"_a": ("d_lag_micro", DECILES), "_b": ("d_d_micro", DECILES)},
        exact=exact and config.exact_quantiles,
    )
    return agg.select(
        F.col("_hour").alias("event_time"),
        "left_symbol",
        "metric",
        "regime",
        *[F.col("_a")[k - 1].alias(f"d_lag_micro_d{k}") for k in range(1, 10)],
        *[F.col("_b")[k - 1].alias(f"d_d_micro_d{k}") for k in range(1, 10)],
    )


def cadence_candidates(
    comparison: DataFrame, relative: DataFrame, cadence: DataFrame, wanted: F.Column | None = None
) -> DataFrame:
    """Compared pairs with their relative timing and stream cadence, both prices known.

    Pairs outside `wanted`, a condition on pair and cadence, are left out before
    the relative timing is joined.
    """
    # The differences follow from the lags, so they are not shuffled.
    rel = relative.select(*LEFT_MESSAGE_KEY, "left_lag_micro", "right_lag_micro", "left_d_micro", "right_d_micro")
    limits = cadence.select(
        "metric",
        "regime",
        strip_dashes("symbol").alias("left_symbol"),
        "q_d_arrival_p50",
        "q_d_extraction_p50",
    )
    rows = (
        comparison.join(bounded_broadcast(limits), on=["metric", "regime", "left_symbol"], how="inner")
        .where(F.col("right_value_re").isNotNull())
        .where(F.col("right_value_ext").isNotNull())
        .where(F.col("q_d_arrival_p50").isNotNull())
    )
    joined = (rows if wanted is None else rows.where(wanted)).join(rel, on=LEFT_MESSAGE_KEY, how="inner")
    return joined.withColumns(
        {
            "d_lag_micro": F.col("left_lag_micro") - F.col("right_lag_micro"),
            "d_d_micro": F.col("left_d_micro") - F.col("right_d_micro"),
        }
    )


def is_fresh(config: AnalysisConfig = DEFAULT_CONFIG) -> F.Column:
    """Both clock distances strictly below factor x the stream's p50 gap (NULL fails)."""
    factor = F.lit(float(config.freshness_factor))
    age_re = F.abs(F.col("left_reception_time_micro") - F.col("right_reception_time_micro"))
    age_ext = F.abs(F.col("left_extraction_time_micro") - F.col("right_extraction_time_micro"))
    return F.coalesce(
        (factor * F.col("q_d_arrival_p50") > age_re) & (factor * F.col("q_d_extraction_p50") > age_ext),
        F.lit(False),
    )


def dislocation(
    comparison: DataFrame,
    relative: DataFrame,
    cadence: DataFrame,
    config: AnalysisConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Fresh pairs with price gaps on both clocks, pairing error and flags."""
    rows = cadence_candidates(comparison, relative, cadence, is_fresh(config))
    bps_re = dislocation_bps("left_value_re", "right_value_re")
    bps_ext = dislocation_bps("left_value_ext", "right_value_ext")
    return (
        rows.withColumn("is_mismatch", mismatch_flag("right_value_re", "right_value_ext", False))
        .withColumn("mid_price_dislocation_bps_re", bps_re)
        .withColumn("mid_price_dislocation_bps_ext", bps_ext)
        .withColumn("error_bps", dislocation_bps("right_value_re", "right_value_ext"))
        .withColumn(
            "sign_flip",
            sign_flip_ratio(F.col("mid_price_dislocation_bps_re"), F.col("mid_price_dislocation_bps_ext")),
        )
        .select(*DISLOCATION_COLUMNS)
    )


def mismatch_by_episode(comparison: DataFrame, messages: DataFrame, episodes: DataFrame) -> DataFrame:
    """Compared pairs whose reception-clock right match lies in a lag run."""
    em = messages.where(F.col("metric") == MID_PRICE).select(
        "metric",
        "regime",
        strip_dashes("symbol").alias("left_symbol"),
        F.col("reception_time_micro").alias("right_reception_time_micro"),
        F.col("symbol").alias("right_symbol"),
        "run_id",
        "minute_bucket",
    )
    runs = episodes.select(
        "metric",
        "regime",
        F.col("symbol").alias("right_symbol"),
        "minute_bucket",
        "run_id",
        "run_length",
        "run_median_size_micro",
        "run_sign",
    )
    # The runs join the narrow messages, so the wide pairs are shuffled once.
    in_runs = em.join(runs, on=["metric", "regime", "right_symbol", "minute_bucket", "run_id"], how="inner")
    joined = comparison.join(
        in_runs, on=["metric", "regime", "left_symbol", "right_reception_time_micro"], how="inner"
    )
    gap_re = log10_ratio("left_value_re", "right_value_re")
    gap_ext = log10_ratio("left_value_ext", "right_value_ext")
    return (
        joined.withColumn("is_mismatch", mismatch_flag("right_value_re", "right_value_ext", True))
        .withColumn("sign_flip", sign_flip_product(gap_re, gap_ext))
        .select(*MISMATCH_EPISODE_COLUMNS)
    )


def stream_cadence(timing_with_gaps: DataFrame, exact: bool = True) -> DataFrame:
    """Median message gap on each clock per stream and regime, over valid transitions.

    Takes a timing table computed with keep_gaps=True.
    """
    gaps = aggregate_with_quantiles(
        timing_with_gaps.where(F.col("d_status") == VALID),
        ["symbol", "metric", "regime"],
        {"_re": ("prev_reception_gap", [0.5]), "_ext": ("prev_extraction_gap", [0.5])},
        F.count(F.lit(1)).alias("n_valid"),
        exact=exact,
    )
    return gaps.select(
        "symbol",
        "metric",
        "regime",
        F.col("_re")[0].alias("q_d_arrival_p50"),
        F.col("_ext")[0].alias("q_d_extraction_p50"),
        "n_valid",
    )
