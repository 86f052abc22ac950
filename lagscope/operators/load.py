"""Processing lag against the number of messages a venue sends."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lagscope.config import DEFAULT_CONFIG, MICROS_PER_SECOND, AnalysisConfig
from lagscope.functions.columns import floor_micros
from lagscope.operators.grouped_quantiles import aggregate_with_quantiles


def arrivals_in_last_second(ticks: DataFrame, messages: DataFrame | None = None) -> DataFrame:
    """Add `load` to `messages` (the ticks themselves by default).

    The load is the number of ticks received from the venue in the second that
    ends with the message's reception.  A tick counts from its reception and
    leaves one second later.  It is put into the second of either moment, so
    each second is counted by itself, with the ticks of the second before it
    there at its start.
    """
    messages = ticks if messages is None else messages
    at = F.col("reception_time_micro")
    own = messages.dropna(subset=["exchange", "reception_time_micro"]).select("*", at.alias("_at"), F.lit(0).alias("_change"))
    changes = F.array(
        F.struct(at.alias("_at"), F.lit(1).alias("_change")),
        F.struct((at + MICROS_PER_SECOND).alias("_at"), F.lit(-1).alias("_change")),
    )
    rows = own.unionByName(ticks.select("exchange", F.inline(changes)), allowMissingColumns=True)
    rows = rows.withColumn("_second", floor_micros(F.col("_at"), MICROS_PER_SECOND))
    second = Window.partitionBy("exchange", "_second").orderBy("_at")
    whole = second.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    so_far = second.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    there_at_start = F.count_if(F.col("_change") < 0).over(whole)
    counted = rows.withColumn("load", there_at_start + F.sum("_change").over(so_far)).where("_change = 0")
    return counted.select(*messages.columns, "load")


def lag_under_load(
    timing: DataFrame,
    ticks: DataFrame,
    config: AnalysisConfig = DEFAULT_CONFIG,
    keep: Callable[[DataFrame, str], DataFrame] = lambda df, name: df,
) -> DataFrame:
    """Lag and stalled messages by venue, regime and load, in classes that double.

    `keep` stores a result under a name and gives it back (see
    TableStore.keep); without it, the load is counted again for each pass of
    the quantiles.
    """
    # The number of binary digits gives the class exactly, where a logarithm would round.
    load_from = F.expr("shiftleft(1L, length(bin(load)) - 1)")
    messages = timing.select("exchange", "regime", "reception_time_micro", "lag_micro")
    rows = arrivals_in_last_second(ticks, messages).select("exchange", "regime", load_from.alias("load_from"), "lag_micro")
    rows = keep(rows, "lag_by_load")
    found = aggregate_with_quantiles(
        rows,
        ["exchange", "regime", "load_from"],
        {"_q": ("lag_micro", [0.5, 0.95])},
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("lag_micro") >= config.stall_threshold_us).alias("stalled_messages"),
        exact=config.exact_quantiles,
    )
    return found.select(
        "exchange",
        "regime",
        "load_from",
        "messages",
        F.col("_q")[0].cast("double").alias("median_lag_micro"),
        F.col("_q")[1].cast("double").alias("p95_lag_micro"),
        "stalled_messages",
        (F.col("stalled_messages") / F.col("messages")).alias("stalled_share"),
    )
