"""Reports over the derived tables: coverage, quality, rates and spreads.

Each report is a grouped aggregation (partial aggregation before the
shuffle) or a message-level join; none gathers a group into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lagscope.config import (
    BUCKET_START,
    CALM,
    DEFAULT_CONFIG,
    FIRST_AFTER_RESUME,
    HIGH,
    SEQUENCE_GAP,
    VALID,
    AnalysisConfig,
)
from lagscope.functions.columns import floor_micros, label_regime, log10_ratio, micros_of, minute_bucket, strip_dashes
from lagscope.functions.quantiles import DECILES
from lagscope.operators.compare import COMPARISON_KEY, cadence_candidates, is_fresh
from lagscope.operators.grouped_quantiles import aggregate_with_quantiles
from lagscope.operators.sliced import deal, number_runs, plan_slices, previous_row
from lagscope.operators.timing import STREAM_KEYS, timing_input
from lagscope.sources.ticks import TICK_COLUMNS, in_time_range

SOURCE_TABLE = "source_table"


def _count_if(cond: Column) -> Column:
    return F.sum(F.when(cond, F.lit(1)).otherwise(F.lit(0))).cast("long")


def _ratio(num: str | Column, den: str | Column) -> Column:
    n = F.col(num) if isinstance(num, str) else num
    d = F.col(den) if isinstance(den, str) else den
    return F.try_divide(n.cast("double"), d.cast("double"))


# Pairing reports.


def pairing_coverage(
    by_reception: DataFrame, by_extraction: DataFrame, config: AnalysisConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Left messages present and matched in each clock's pairing, per symbol and regime."""

    def seen(pairs: DataFrame, clock: str) -> DataFrame:
        matched = F.col(f"right_{clock}_time_micro").isNotNull()
        return pairs.where(F.col("left_sequence").isNotNull()).select(
            *COMPARISON_KEY, F.lit(clock == "reception").alias("_by_reception"), matched.alias("_matched")
        )

    rows = seen(by_reception, "reception").unionByName(seen(by_extraction, "extraction"))
    # Nearly every row has a key of its own: a task needs memory for all its rows.
    tasks = -(-rows.count() // (config.slice_target_rows or DEFAULT_CONFIG.slice_target_rows))
    by_reception_clock, matched = F.col("_by_reception"), F.col("_matched")
    keys = (
        deal(rows, COMPARISON_KEY, tasks)
        .groupBy(*COMPARISON_KEY)
        .agg(
            F.bool_or(by_reception_clock).alias("_in_re"),
            F.bool_or(~by_reception_clock).alias("_in_ext"),
            F.bool_or(by_reception_clock & matched).alias("_m_re"),
            F.bool_or(~by_reception_clock & matched).alias("_m_ext"),
        )
    )
    in_re, in_ext = F.col("_in_re"), F.col("_in_ext")
    return keys.groupBy("left_symbol", "regime").agg(
        F.count(F.lit(1)).alias("keys"),
        _count_if(in_re & in_ext).alias("both_sides"),
        _count_if(in_re & ~in_ext).alias("reception_only"),
        _count_if(~in_re & in_ext).alias("extraction_only"),
        _count_if(F.col("_m_re")).alias("matched_re"),
        _count_if(F.col("_m_ext")).alias("matched_ext"),
    )


_LEFT_ROW = ["left_symbol", "left_sequence", "left_reception_time_micro", "left_value"]


def chunk_reach_effect(chunked: DataFrame, unbounded: DataFrame) -> DataFrame:
    """How the chunk reach changes reception-clock matches against unbounded pairing.

    Both inputs hold one row per left row; rows pair up by the left row's
    symbol, sequence, clock and value, repeats one to one in a fixed order.
    """
    w = Window.partitionBy(*_LEFT_ROW).orderBy(
        "event_time", "right_reception_time_micro", "right_sequence", "right_value"
    )

    def numbered(df: DataFrame, suffix: str) -> DataFrame:
        return df.select(
            *_LEFT_ROW,
            "regime",
            F.row_number().over(w).alias("_copy"),
            F.col("right_reception_time_micro").alias(f"_rt_{suffix}"),
            F.col("right_sequence").alias(f"_rs_{suffix}"),
        )

    a = numbered(chunked, "c")
    b = numbered(unbounded, "u").drop("regime")
    b = b.select(*[F.col(c).alias(f"_u_{c}") for c in _LEFT_ROW + ["_copy"]], "_rt_u", "_rs_u")
    on = [a[c].eqNullSafe(b[f"_u_{c}"]) for c in _LEFT_ROW + ["_copy"]]
    joined = a.join(b, on=on, how="left")
    same = F.col("_rt_c").eqNullSafe(F.col("_rt_u")) & F.col("_rs_c").eqNullSafe(F.col("_rs_u"))
    lost = F.col("_rt_c").isNull() & F.col("_rt_u").isNotNull()
    return joined.groupBy("left_symbol", "regime").agg(
        F.count(F.lit(1)).alias("left_rows"),
        _count_if(same).alias("same_match"),
        _count_if(lost).alias("unmatched_chunked_only"),
        _count_if(~same & ~lost).alias("different_match"),
    )


_LEFT_IDENTITY = ["event_time", "left_symbol", "regime", "left_sequence", "left_reception_time_micro", "left_value"]


def tie_multiplicity(by_reception: DataFrame, all_ties: DataFrame) -> DataFrame:
    """Left rows the all-ties pairing multiplies, per symbol and regime.

    Identical left rows share one identity; each identity appears c times
    in the pairing and c x k times with all ties, so k > 1 marks its rows
    as multiplied.
    """
    once = by_reception.groupBy(*_LEFT_IDENTITY).agg(F.count(F.lit(1)).alias("_c"))
    tied = all_ties.groupBy(*_LEFT_IDENTITY).agg(F.count(F.lit(1)).alias("_t"))
    tied = tied.select(*[F.col(c).alias(f"_k_{c}") for c in _LEFT_IDENTITY], "_t")
    on = [once[c].eqNullSafe(tied[f"_k_{c}"]) for c in _LEFT_IDENTITY]
    joined = once.join(tied, on=on, how="left").fillna(0, subset=["_t"])
    return joined.groupBy("left_symbol", "regime").agg(
        F.sum("_c").cast("long").alias("left_rows"),
        F.sum(F.when(F.col("_t") > F.col("_c"), F.col("_c")).otherwise(F.lit(0))).cast("long").alias(
            "multiplied_rows"
        ),
        F.sum(F.col("_t") - F.col("_c")).cast("long").alias("extra_rows"),
    )


def pair_age_quantiles(
    by_reception: DataFrame, by_extraction: DataFrame, config: AnalysisConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Age of the matched right quote on each clock: unmatched count and quantiles."""
    re = by_reception.select(
        F.lit("re").alias("clock"),
        "left_symbol",
        "regime",
        F.col("right_reception_time_micro").alias("_right"),
        (F.col("left_reception_time_micro") - F.col("right_reception_time_micro")).alias("_age"),
    )
    ext = by_extraction.select(
        F.lit("ext").alias("clock"),
        "left_symbol",
        "regime",
        F.col("right_extraction_time_micro").alias("_right"),
        (F.col("left_extraction_time_micro") - F.col("right_extraction_time_micro")).alias("_age"),
    )
    ages = aggregate_with_quantiles(
        re.unionByName(ext),
        ["clock", "left_symbol", "regime"],
        {"_q": ("_age", [0.5, 0.95])},
        F.count(F.lit(1)).alias("left_rows"),
        _count_if(F.col("_right").isNull()).alias("unmatched"),
        F.max("_age").alias("max_age_micro"),
        exact=config.exact_quantiles,
    )
    return ages.select(
        "clock",
        "left_symbol",
        "regime",
        "left_rows",
        "unmatched",
        F.col("_q")[0].alias("median_age_micro"),
        F.col("_q")[1].alias("p95_age_micro"),
        "max_age_micro",
    )


def clock_effect_summary(comparison: DataFrame, config: AnalysisConfig = DEFAULT_CONFIG) -> DataFrame:
    """How often the clock changes the matched price, by how much, and sign flips."""
    both = F.col("right_value_re").isNotNull() & F.col("right_value_ext").isNotNull()
    positive = (
        both
        & (F.col("left_value_re") > 0)
        & (F.col("left_value_ext") > 0)
        & (F.col("right_value_re") > 0)
        & (F.col("right_value_ext") > 0)
    )
    g_re = log10_ratio("left_value_re", "right_value_re")
    g_ext = log10_ratio("left_value_ext", "right_value_ext")
    rows = comparison.select(
        "left_symbol",
        "regime",
        both.alias("_both"),
        (both & (F.col("right_value_re") != F.col("right_value_ext"))).alias("_mis"),
        positive.alias("_pos"),
        F.when(positive, (g_re * g_ext <= 0)).alias("_flip"),
        F.when(positive, F.abs(F.lit(10000.0) * log10_ratio("right_value_re", "right_value_ext"))).alias("_err"),
    )
    effects = aggregate_with_quantiles(
        rows,
        ["left_symbol", "regime"],
        {"_q": ("_err", [0.95])},
        F.count(F.lit(1)).alias("pairs"),
        _count_if(F.col("_both")).alias("matched_both"),
        _count_if(F.col("_mis")).alias("mismatches"),
        _count_if(F.col("_pos")).alias("_npos"),
        _count_if(F.col("_flip")).alias("sign_flips"),
        F.avg("_err").alias("mean_abs_error_bps"),
        exact=config.exact_quantiles,
    )
    return effects.select(
        "left_symbol",
        "regime",
        "pairs",
        "matched_both",
        "mismatches",
        _ratio("mismatches", F.when(F.col("matched_both") > 0, F.col("matched_both"))).alias("mismatch_rate"),
        "sign_flips",
        _ratio("sign_flips", F.when(F.col("_npos") > 0, F.col("_npos"))).alias("flip_rate"),
        "mean_abs_error_bps",
        F.col("_q")[0].alias("p95_abs_error_bps"),
    )


# Dislocation reports.


def dislocation_by_minute(dislocation: DataFrame) -> DataFrame:
    """Minute series of price gaps, mismatch and flip rates per left symbol."""
    return dislocation.groupBy("left_symbol", minute_bucket("event_time").alias("minute")).agg(
        F.count(F.lit(1)).alias("pairs"),
        F.avg("mid_price_dislocation_bps_re").alias("mean_bps_re"),
        F.avg("mid_price_dislocation_bps_ext").alias("mean_bps_ext"),
        F.avg(F.col("is_mismatch").cast("double")).alias("mismatch_rate"),
        F.avg(F.col("sign_flip").cast("double")).alias("flip_rate"),
    )


def mismatch_by_lag_decile(dislocation: DataFrame, config: AnalysisConfig = DEFAULT_CONFIG) -> DataFrame:
    """Mismatch and flip rates by decile of the cross-venue lag difference.

    The nine deciles of each (symbol, regime) form one small row per group;
    a row's bucket is 1 plus the number of deciles below its value, so equal
    values share a bucket.
    """
    rows = dislocation.where(F.col("d_lag_micro").isNotNull())
    cuts = aggregate_with_quantiles(
        rows, ["left_symbol", "regime"], {"_q": ("d_lag_micro", DECILES)}, exact=config.exact_quantiles
    )
    d = F.col("d_lag_micro").cast("double")
    bucketed = rows.join(cuts, on=["left_symbol", "regime"], how="inner").withColumn(
        "bucket", (F.size(F.filter("_q", lambda q: d > q)) + F.lit(1)).cast("long")
    )
    return bucketed.groupBy("left_symbol", "regime", "bucket").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(F.col("is_mismatch").cast("double")).alias("mismatch_rate"),
        F.avg(F.col("sign_flip").cast("double")).alias("flip_rate"),
        F.min("d_lag_micro").alias("min_d_lag_micro"),
        F.max("d_lag_micro").alias("max_d_lag_micro"),
    )


TOP_COLUMNS = [
    "left_symbol",
    "rank",
    "event_time",
    "regime",
    "left_sequence",
    "left_reception_time_micro",
    "error_bps",
    "mid_price_dislocation_bps_re",
    "mid_price_dislocation_bps_ext",
    "is_mismatch",
]


def top_dislocations(dislocation: DataFrame, k: int = 20, spread: int = 64) -> DataFrame:
    """Per left symbol, the k pairs where the clock moved the matched price most.

    Two phases keep a busy symbol off a single task: the top k within each
    of `spread` hash groups of a symbol first, then the top k of those at
    most spread x k candidates.
    """
    # The ranking order; the columns after left_sequence only fix the order
    # of rows tied on it, which are otherwise interchangeable.
    order = [
        F.abs("error_bps").desc(),
        F.col("error_bps").desc(),
        F.col("left_reception_time_micro").asc(),
        F.col("left_sequence").asc_nulls_last(),
        F.col("event_time").asc(),
        F.col("regime").asc(),
        F.col("mid_price_dislocation_bps_re").asc_nulls_last(),
        F.col("mid_price_dislocation_bps_ext").asc_nulls_last(),
        F.col("is_mismatch").asc_nulls_last(),
    ]
    rows = dislocation.where(F.col("error_bps").isNotNull()).withColumn(
        "_group", F.pmod(F.xxhash64("left_sequence", "left_reception_time_micro", "event_time"), F.lit(spread))
    )
    local = rows.withColumn(
        "_r", F.row_number().over(Window.partitionBy("left_symbol", "_group").orderBy(*order))
    ).where(F.col("_r") <= k)
    ranked = local.withColumn("rank", F.row_number().over(Window.partitionBy("left_symbol").orderBy(*order)))
    return ranked.where(F.col("rank") <= k).withColumn("rank", F.col("rank").cast("long")).select(*TOP_COLUMNS)


def freshness_pass_rate(
    comparison: DataFrame, relative: DataFrame, cadence: DataFrame, config: AnalysisConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Share of cadence candidates that meet both freshness limits."""
    rows = cadence_candidates(comparison, relative, cadence)
    return (
        rows.groupBy("left_symbol", "regime")
        .agg(F.count(F.lit(1)).alias("candidates"), _count_if(is_fresh(config)).alias("fresh"))
        .withColumn("fresh_share", _ratio("fresh", "candidates"))
    )


def mismatch_by_run_type(mismatch_by_episode: DataFrame) -> DataFrame:
    """Mismatch and flip rates of pairs while the right lag compresses or stretches."""
    return (
        mismatch_by_episode.groupBy("regime", "run_sign")
        .agg(
            F.count(F.lit(1)).alias("pairs"),
            _count_if(F.col("is_mismatch") == 1).alias("mismatches"),
            F.count("is_mismatch").alias("_known"),
            F.avg(F.col("sign_flip").cast("double")).alias("flip_rate"),
            F.avg(F.col("run_length").cast("double")).alias("mean_run_length"),
        )
        .select(
            "regime",
            "run_sign",
            "pairs",
            "mismatches",
            _ratio("mismatches", F.when(F.col("_known") > 0, F.col("_known"))).alias("mismatch_rate"),
            "flip_rate",
            "mean_run_length",
        )
    )


def cadence_check(supplied: DataFrame, measured: DataFrame) -> DataFrame:
    """Supplied cadence against cadence measured in the ticks, stream by stream."""
    s = supplied.select(
        "symbol",
        "metric",
        "regime",
        F.col("q_d_arrival_p50").alias("supplied_arrival_p50"),
        F.col("q_d_extraction_p50").alias("supplied_extraction_p50"),
        F.lit(True).alias("_s"),
    )
    m = measured.select(
        "symbol",
        "metric",
        "regime",
        F.col("q_d_arrival_p50").alias("measured_arrival_p50"),
        F.col("q_d_extraction_p50").alias("measured_extraction_p50"),
        F.lit(True).alias("_m"),
    )
    joined = s.join(m, on=["symbol", "metric", "regime"], how="full")
    status = (
        F.when(F.col("_s").isNotNull() & F.col("_m").isNotNull(), F.lit("both"))
        .when(F.col("_s").isNotNull(), F.lit("supplied_only"))
        .otherwise(F.lit("measured_only"))
    )
    ratio = F.when(
        F.col("supplied_arrival_p50") != 0,
        _ratio("measured_arrival_p50", "supplied_arrival_p50"),
    )
    return joined.select(
        "symbol",
        "metric",
        "regime",
        "supplied_arrival_p50",
        "measured_arrival_p50",
        "supplied_extraction_p50",
        "measured_extraction_p50",
        ratio.alias("arrival_ratio"),
        status.alias("status"),
    )


# Per-venue timing reports.


def minute_lag_profile(timing: DataFrame, config: AnalysisConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per stream and minute: messages, lag quantiles and maximum, valid and gap counts."""
    profile = aggregate_with_quantiles(
        timing.withColumn("minute", minute_bucket("event_time")),
        STREAM_KEYS + ["minute"],
        {"_q": ("lag_micro", [0.5, 0.95])},
        F.count(F.lit(1)).alias("messages"),
        F.max("lag_micro").alias("max_lag_micro"),
        _count_if(F.col("d_status") == VALID).alias("n_valid"),
        _count_if(F.col("d_status") == SEQUENCE_GAP).alias("n_sequence_gap"),
        exact=config.exact_quantiles,
    )
    return profile.select(
        *STREAM_KEYS,
        "minute",
        "messages",
        F.col("_q")[0].alias("median_lag_micro"),
        F.col("_q")[1].alias("p95_lag_micro"),
        "max_lag_micro",
        "n_valid",
        "n_sequence_gap",
    )


def negative_lag_share(ticks: DataFrame, config: AnalysisConfig = DEFAULT_CONFIG) -> DataFrame:
    """How often extraction precedes reception, per stream and regime."""
    raw = F.col("extraction_time_micro") - F.col("reception_time_micro")
    return (
        timing_input(ticks, config)
        .withColumn("regime", label_regime("event_time", config))
        .groupBy(*STREAM_KEYS, "regime")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            _count_if(raw < 0).alias("negative_lag_rows"),
            F.min(raw).alias("min_raw_lag_micro"),
        )
        .select(
            *STREAM_KEYS,
            "regime",
            "rows",
            "negative_lag_rows",
            _ratio("negative_lag_rows", "rows").alias("negative_lag_share"),
            "min_raw_lag_micro",
        )
    )


def sequence_continuity(timing_with_gaps: DataFrame) -> DataFrame:
    """Status counts, messages missing in gaps and backward steps per stream-regime."""
    gap = F.col("d_status") == SEQUENCE_GAP
    step = F.col("sequence") - F.col("prev_sequence")
    return timing_with_gaps.groupBy(*STREAM_KEYS, "regime").agg(
        _count_if(F.col("d_status") == VALID).alias("n_valid"),
        _count_if(F.col("d_status") == BUCKET_START).alias("n_bucket_start"),
        _count_if(gap).alias("n_sequence_gap"),
        _count_if(F.col("d_status") == FIRST_AFTER_RESUME).alias("n_first_after_resume"),
        F.coalesce(F.sum(F.when(gap & (step - 1 > 0), step - 1)), F.lit(0)).cast("long").alias("missing_messages"),
        _count_if(gap & (F.col("sequence") <= F.col("prev_sequence"))).alias("n_backward"),
    )


STALL_ORDER = ["reception_time_micro", "extraction_time_micro", "sequence", "event_time", "lag_micro"]


def extraction_stalls(timing: DataFrame, config: AnalysisConfig = DEFAULT_CONFIG) -> DataFrame:
    """Maximal runs of consecutive messages of a stream with lag at or above a threshold.

    Runs are followed across minutes, in reception, extraction, sequence
    order, with the same slicing as the timing window.
    """
    rows = timing.withColumn(
        "_state", F.when(F.col("lag_micro") >= config.stall_threshold_us, F.lit(1)).otherwise(F.lit(0))
    )
    rows, slice_col = plan_slices(rows, STREAM_KEYS, "reception_time_micro", config.slice_target_rows)
    numbered = number_runs(rows, STREAM_KEYS, STALL_ORDER, "_state", slice_col, run_id="_stall")
    return (
        numbered.where(F.col("_state") == 1)
        .groupBy(*STREAM_KEYS, "_stall")
        .agg(
            F.min("reception_time_micro").alias("stall_start_micro"),
            F.max("reception_time_micro").alias("stall_end_micro"),
            F.count(F.lit(1)).alias("rows"),
            F.max("lag_micro").alias("max_lag_micro"),
        )
        .drop("_stall")
    )


def run_length_histogram(episodes: DataFrame) -> DataFrame:
    """Number of runs and transitions per venue, regime, direction and length."""
    return episodes.groupBy("exchange", "regime", "run_sign", "run_length").agg(
        F.count(F.lit(1)).alias("episodes"),
        (F.count(F.lit(1)) * F.col("run_length")).cast("long").alias("transitions"),
    )


def regime_lag_contrast(summary: DataFrame) -> DataFrame:
    """Median lag and message rate of each stream in the calm and the high regime."""
    calm = summary.where(F.col("regime") == CALM).select(
        *STREAM_KEYS,
        F.col("median_d0_micro").alias("calm_median_d0_micro"),
        F.col("message_rate_per_second").alias("calm_rate_per_second"),
    )
    high = summary.where(F.col("regime") == HIGH).select(
        *STREAM_KEYS,
        F.col("median_d0_micro").alias("high_median_d0_micro"),
        F.col("message_rate_per_second").alias("high_rate_per_second"),
    )
    return calm.join(high, on=STREAM_KEYS, how="inner").select(
        *STREAM_KEYS,
        "calm_median_d0_micro",
        "high_median_d0_micro",
        "calm_rate_per_second",
        "high_rate_per_second",
        F.when(F.col("calm_median_d0_micro") != 0, _ratio("high_median_d0_micro", "calm_median_d0_micro")).alias(
            "median_lag_ratio"
        ),
    )


def venue_lag_comparison(
    left_timing: DataFrame, right_timing: DataFrame, config: AnalysisConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Both venues' message counts and median lags per market, metric and regime."""

    def side(timing: DataFrame, name: str, symbol: Column) -> DataFrame:
        grouped = aggregate_with_quantiles(
            timing.withColumn("normalized_symbol", symbol),
            ["normalized_symbol", "metric", "regime"],
            {"_q": ("lag_micro", [0.5])},
            F.count(F.lit(1)).alias(f"{name}_messages"),
            exact=config.exact_quantiles,
        )
        return grouped.withColumn(f"{name}_median_d0_micro", F.col("_q")[0]).drop("_q")

    left = side(left_timing, "left", F.col("symbol"))
    right = side(right_timing, "right", strip_dashes("symbol"))
    return left.join(right, on=["normalized_symbol", "metric", "regime"], how="inner").select(
        "normalized_symbol",
        "metric",
        "regime",
        "left_messages",
        "right_messages",
        "left_median_d0_micro",
        "right_median_d0_micro",
        (F.col("left_median_d0_micro") - F.col("right_median_d0_micro")).alias("median_lag_difference"),
    )


# Raw-table reports.


def venue_symbol_coverage(left_ticks: DataFrame, right_ticks: DataFrame) -> DataFrame:
    """Markets on one venue only or on both, after symbol normalization."""
    left = left_ticks.groupBy(F.col("symbol").alias("normalized_symbol")).agg(
        F.count(F.lit(1)).alias("left_rows")
    )
    right = right_ticks.groupBy(strip_dashes("symbol").alias("normalized_symbol")).agg(
        F.count(F.lit(1)).alias("right_rows")
    )
    return (
        left.join(right, on="normalized_symbol", how="full")
        .fillna(0, subset=["left_rows", "right_rows"])
        .withColumn("on_both", (F.col("left_rows") > 0) & (F.col("right_rows") > 0))
    )


def stream_inventory(ticks: DataFrame, config: AnalysisConfig = DEFAULT_CONFIG) -> DataFrame:
    """Size, time span, sequence range and excluded rows of every stream."""
    inside = in_time_range(config.start_us, config.end_us)
    return ticks.groupBy(*STREAM_KEYS).agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("event_time").alias("first_event_time"),
        F.max("event_time").alias("last_event_time"),
        F.min("sequence").alias("min_sequence"),
        F.max("sequence").alias("max_sequence"),
        _count_if(F.col("extraction_time_micro").isNull()).alias("null_extraction_rows"),
        _count_if(~F.coalesce(inside, F.lit(False))).alias("rows_outside_hour"),
    )


def with_source(ticks: DataFrame, name: str) -> DataFrame:
    return ticks.withColumn(SOURCE_TABLE, F.lit(name))


def duplicate_ticks(tagged: DataFrame) -> DataFrame:
    """Exactly repeated rows per source table, with their number of copies.

    Grouping treats NULL as equal to NULL; partial aggregation counts the
    copies of a hot row on every task before the shuffle.
    """
    return (
        tagged.groupBy(*TICK_COLUMNS, SOURCE_TABLE)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def resent_messages(tagged: DataFrame) -> DataFrame:
    """Messages of a stream received more than once at different times."""
    return (
        tagged.where(F.col("sequence").isNotNull())
        .groupBy(*STREAM_KEYS, "sequence")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.countDistinct("reception_time_micro").alias("distinct_receptions"),
            F.min("reception_time_micro").alias("first_reception_time_micro"),
            F.max("reception_time_micro").alias("last_reception_time_micro"),
            F.coalesce(F.min("value") != F.max("value"), F.lit(False)).alias("values_differ"),
        )
        .where(F.col("distinct_receptions") > 1)
    )


def lag_stall_summary(stalls: DataFrame, config: AnalysisConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per stream and regime (of the stall's first message): stall count and durations."""
    regime = F.when(F.col("stall_start_micro") < config.regime_split_us, F.lit(CALM)).otherwise(F.lit(HIGH))
    duration = F.col("stall_end_micro") - F.col("stall_start_micro")
    return stalls.groupBy(*STREAM_KEYS, regime.alias("regime")).agg(
        F.count(F.lit(1)).alias("stalls"),
        F.sum("rows").cast("long").alias("stalled_messages"),
        F.sum(duration).cast("long").alias("total_stall_micro"),
        F.max(duration).alias("longest_stall_micro"),
        F.max("max_lag_micro").alias("max_lag_micro"),
    )


CHURN_ORDER = [
    "left_reception_time_micro",
    "left_sequence",
    "left_extraction_time_micro",
    "event_time",
    "right_sequence_re",
    "right_sequence_ext",
]
CHURN_COLUMNS = ["left_symbol", *CHURN_ORDER]


def single_messages(comparison: DataFrame) -> DataFrame:
    """The comparison with one row for each time a left message was received.

    A message received n times has n x n rows there.  Its copies keep their
    order on both clocks, so the k-th reception belongs to the k-th extraction.
    Exact repeats count once.
    """
    copies = Window.partitionBy(*COMPARISON_KEY)
    received = F.dense_rank().over(copies.orderBy("left_reception_time_micro"))
    extracted = F.dense_rank().over(copies.orderBy("left_extraction_time_micro"))
    ranked = comparison.select(*CHURN_COLUMNS, received.alias("_received"), extracted.alias("_extracted"))
    return ranked.where(F.col("_received") == F.col("_extracted")).drop("_received", "_extracted").distinct()


def pair_match_churn(comparison: DataFrame, config: AnalysisConfig = DEFAULT_CONFIG) -> DataFrame:
    """How often consecutive left messages switch to a different right match, per market and minute.

    Within each (left symbol, minute), messages are ordered by left
    reception, sequence, extraction and event time, then by the matched
    sequences; a switch on a clock is a message whose matched right sequence
    differs (NULL-safe) from the previous one's.
    """
    rows = single_messages(comparison)
    rows = rows.withColumn("_minute", floor_micros(micros_of("event_time"), 60_000_000))
    rows, slice_col = plan_slices(
        rows, ["left_symbol", "_minute"], "left_reception_time_micro", config.slice_target_rows
    )
    prev = previous_row(
        rows,
        ["left_symbol", "_minute"],
        CHURN_ORDER,
        {"re": F.col("right_sequence_re"), "ext": F.col("right_sequence_ext")},
        slice_col,
    )
    has_prev = F.col("_prev").isNotNull()
    switched_re = has_prev & ~F.col("right_sequence_re").eqNullSafe(F.col("_prev")["re"])
    switched_ext = has_prev & ~F.col("right_sequence_ext").eqNullSafe(F.col("_prev")["ext"])
    return prev.groupBy("left_symbol", F.timestamp_micros("_minute").alias("minute")).agg(
        F.count(F.lit(1)).alias("left_messages"),
        _count_if(switched_re).alias("switches_re"),
        _count_if(switched_ext).alias("switches_ext"),
        _count_if(switched_re & switched_ext).alias("switches_both"),
    )
