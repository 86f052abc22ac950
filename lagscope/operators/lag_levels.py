"""When a stream's processing lag leaves its usual level, for a while or for good."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lagscope.config import DEFAULT_CONFIG, MICROS_PER_SECOND, AnalysisConfig
from lagscope.functions.columns import micros_of
from lagscope.operators.grouped_quantiles import aggregate_with_quantiles
from lagscope.operators.reports import STALL_ORDER
from lagscope.operators.sliced import number_runs, plan_slices, sums_of_earlier
from lagscope.operators.timing import STREAM_KEYS

HALF_LIFE_US = 60 * MICROS_PER_SECOND
# A lag is high beyond this many deviations, and at least this much, above the usual one.
DEVIATIONS, LEAST_RISE_US = 4, 1000


def smoothed_lag_alerts(
    timing: DataFrame, config: AnalysisConfig = DEFAULT_CONFIG, half_life_us: int = HALF_LIFE_US
) -> DataFrame:
    """Runs of messages whose lag is far above the stream's recent level.

    The level is a mean of all earlier lags in which a message loses half its
    weight every `half_life_us`.  Weights written relative to the start of the
    range turn that mean into a ratio of running sums, which slices of a stream
    can hand on.  They stay in the range of a double for about 1,000 half-lives.
    """
    lag = F.col("lag_micro").cast("double")
    weight = F.pow(F.lit(2.0), (F.col("reception_time_micro") - config.start_us) / half_life_us)
    timing = timing.select(*STREAM_KEYS, *STALL_ORDER)
    rows, slice_col = plan_slices(timing, STREAM_KEYS, "reception_time_micro", config.slice_target_rows)
    sums = {"_w": weight, "_wx": weight * lag, "_wxx": weight * lag * lag}
    rows = sums_of_earlier(rows, STREAM_KEYS, STALL_ORDER, sums, slice_col)
    usual = F.try_divide("_wx", "_w")
    variance = F.greatest(F.try_divide("_wxx", "_w") - usual * usual, F.lit(0.0))
    rows = rows.withColumn("_usual", usual).withColumn(
        "_limit", usual + F.greatest(DEVIATIONS * F.sqrt(variance), F.lit(float(LEAST_RISE_US)))
    )
    # Half a microsecond of room, so that rounding decides nothing.
    rows = rows.withColumn("_high", F.when(lag > F.col("_limit") + 0.5, F.lit(1)).otherwise(F.lit(0)))
    runs = number_runs(rows, STREAM_KEYS, STALL_ORDER, "_high", slice_col, run_id="_run").where("_high = 1")
    place = F.struct(*STALL_ORDER, "_w")  # equal messages differ in the weight before them
    return (
        runs.groupBy(*STREAM_KEYS, "_run")
        .agg(
            F.min("reception_time_micro").alias("alert_start_micro"),
            F.max("reception_time_micro").alias("alert_end_micro"),
            F.count(F.lit(1)).alias("messages"),
            F.max("lag_micro").alias("max_lag_micro"),
            F.min_by("_usual", place).alias("usual_lag_micro"),
            F.min_by("_limit", place).alias("limit_micro"),
        )
        .drop("_run")
    )


def measured_regime_split(
    timing: DataFrame,
    config: AnalysisConfig = DEFAULT_CONFIG,
    keep: Callable[[DataFrame, str], DataFrame] = lambda df, name: df,
) -> DataFrame:
    """The time at which each stream's lag changed its level most clearly.

    A split scores one for every message after it that lags more than one
    before it, and minus one where it lags less.  Pairs on the same side of a
    split cancel out, so its score is a running sum over the messages before it
    of how many in the whole stream lag more, minus how many lag less.  Two
    running sums find all scores: one in order of lag, one in order of time.

    `keep` stores a result under a name and gives it back (see
    TableStore.keep); without it, every later step computes the earlier ones
    again.
    """
    lags = keep(timing.groupBy(*STREAM_KEYS, "lag_micro").agg(F.count(F.lit(1)).alias("_equal")), "lag_counts")
    totals = lags.groupBy(*STREAM_KEYS).agg(F.sum("_equal").alias("_rows"))
    lags, slice_col = plan_slices(lags, STREAM_KEYS, "lag_micro", config.slice_target_rows)
    lags = sums_of_earlier(lags, STREAM_KEYS, ["lag_micro"], {"_less": F.col("_equal")}, slice_col)
    balance = F.col("_rows") - F.col("_equal") - 2 * F.col("_less")
    balances = lags.join(totals, STREAM_KEYS).select(*STREAM_KEYS, "lag_micro", "_rows", balance.alias("_balance"))
    moments = (
        timing.select(*STREAM_KEYS, "lag_micro", micros_of("event_time").alias("_at"))
        .join(keep(balances, "lag_balances"), [*STREAM_KEYS, "lag_micro"])
        .groupBy(*STREAM_KEYS, "_at")
        .agg(F.count(F.lit(1)).alias("_n"), F.sum("_balance").alias("_balance"), F.first("_rows").alias("_rows"))
    )
    moments, slice_col = plan_slices(keep(moments, "moments"), STREAM_KEYS, "_at", config.slice_target_rows)
    sums = {"rows_before": F.col("_n"), "_score": F.col("_balance")}
    splits = sums_of_earlier(moments, STREAM_KEYS, ["_at"], sums, slice_col)
    best = F.max_by(F.struct("_at", "rows_before", "_rows", "_score"), F.struct(F.abs("_score"), -F.col("_at")))
    chosen = splits.groupBy(*STREAM_KEYS).agg(best.alias("_s")).select(*STREAM_KEYS, "_s.*").where("_score <> 0")
    chosen = keep(chosen, "splits")

    sides = timing.join(chosen.select(*STREAM_KEYS, "_at"), STREAM_KEYS)
    before = micros_of("event_time") < F.col("_at")
    sides = sides.select(
        *STREAM_KEYS,
        F.when(before, F.col("lag_micro")).alias("_before"),
        F.when(~before, F.col("lag_micro")).alias("_after"),
    )
    medians = aggregate_with_quantiles(sides, STREAM_KEYS, {"_b": ("_before", [0.5]), "_a": ("_after", [0.5])})
    after = F.col("_rows") - F.col("rows_before")
    return chosen.join(medians, STREAM_KEYS).select(
        *STREAM_KEYS,
        F.timestamp_micros("_at").alias("split_time"),
        "rows_before",
        after.alias("rows_after"),
        (F.col("_score") / (F.col("rows_before") * after)).alias("lag_shift"),
        F.col("_b")[0].cast("double").alias("median_before_micro"),
        F.col("_a")[0].cast("double").alias("median_after_micro"),
    )
