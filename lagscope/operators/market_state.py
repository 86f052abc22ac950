"""What was known of a market at each left-venue price, and what follows from it.

market_state carries the latest value of every venue and metric through one
ordered pass, so five as-of matches cost a single sort.  crossed_windows finds
the periods in which the venues' quotes cross, lead_lag which venue's price
moves first.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lagscope.config import CALM, DEFAULT_CONFIG, HIGH, MID_PRICE, AnalysisConfig
from lagscope.functions.columns import label_regime, strip_dashes
from lagscope.operators.asof import chunk_of
from lagscope.operators.sliced import last_non_nulls, number_runs, plan_slices
from lagscope.sources.ticks import in_time_range

SPREAD, IMBALANCE = "spread", "imbalance"
STATES = {
    "left_spread": ("left", SPREAD),
    "left_imbalance": ("left", IMBALANCE),
    "right_mid_price": ("right", MID_PRICE),
    "right_spread": ("right", SPREAD),
    "right_imbalance": ("right", IMBALANCE),
}
# Edges below this share of the price are rounding, not a crossing.
LEAST_EDGE = 1e-9
GRID_US = 100_000
OFFSETS = range(-10, 11)
# Correlations smaller than this are rounding.
LEAST_CORRELATION = 1e-9


def on_both_clocks(rows: DataFrame) -> DataFrame:
    """Every row twice: clock 're' and 'ext', its time on that clock and on the other one."""
    reception, extraction = F.col("reception_time_micro"), F.col("extraction_time_micro")
    views = F.array(
        F.struct(F.lit("re").alias("clock"), reception.alias("at"), extraction.alias("other_at")),
        F.struct(F.lit("ext").alias("clock"), extraction.alias("at"), reception.alias("other_at")),
    )
    return rows.select("*", F.inline(views))


def _venue_rows(left: DataFrame, right: DataFrame, config: AnalysisConfig) -> DataFrame:
    """Rows of the pairing range of both venues, with venue and the left form of the symbol."""
    both = left.withColumn("venue", F.lit("left")).withColumn("market", F.col("symbol")).unionByName(
        right.withColumn("venue", F.lit("right")).withColumn("market", strip_dashes("symbol"))
    )
    return both.where(in_time_range(config.start_us, config.pairing_end_us))


def market_state(left: DataFrame, right: DataFrame, config: AnalysisConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per left mid price and clock: the latest spread, imbalance and opposite price of its market.

    left and right are raw tick tables.  Each state follows the rule of the
    chunked pairing: the greatest clock not above the left row's, among rows of
    the same or the previous chunk of event time; ties go to the highest
    sequence, then the other clock, then the value.
    """
    rows = _venue_rows(left, right, config).withColumn("_chunk", chunk_of(config).cast("long"))
    seeking = (F.col("venue") == "left") & (F.col("metric") == MID_PRICE)
    kinds = {name: (F.col("venue") == venue) & (F.col("metric") == metric) for name, (venue, metric) in STATES.items()}
    used = seeking
    for kind in kinds.values():
        used = used | kind
    # Left prices look for a match in their own chunk; all others can be found from two.
    chunks = F.when(seeking, F.array("_chunk")).otherwise(F.array(F.col("_chunk"), F.col("_chunk") + 1))
    views = on_both_clocks(rows.where(used)).where(seeking | F.col("at").isNotNull())
    views = views.select(
        "clock", "market", F.explode(chunks).alias("_view"), "at", "other_at", "venue", "metric", "event_time",
        "sequence", "value", seeking.cast("int").alias("_seeking"),
    )
    keys = ["clock", "market", "_view"]
    views, slice_col = plan_slices(views, keys, "at", config.slice_target_rows)
    found = F.struct("at", "value")
    carried = last_non_nulls(
        views,
        keys,
        ["at", "_seeking", "sequence", "other_at", "value"],
        {name: F.when(kind, found) for name, kind in kinds.items()},
        slice_col,
    )
    states = carried.where("_seeking = 1")
    # A left price without a time on this clock matches nothing.
    known = {name: F.when(F.col("at").isNotNull(), F.col(name)) for name in STATES}
    oldest = F.least(*[state["at"] for state in known.values()])
    return states.select(
        "clock",
        "event_time",
        F.col("market").alias("left_symbol"),
        label_regime("event_time", config).alias("regime"),
        F.col("sequence").alias("left_sequence"),
        F.col("at").alias("left_clock_micro"),
        F.col("value").alias("left_mid_price"),
        *[state["value"].alias(name) for name, state in known.items()],
        (F.col("at") - oldest).alias("oldest_age_micro"),
    )


def is_finite(value: Column) -> Column:
    """NaN compares above every number, infinity included."""
    return (value > float("-inf")) & (value < float("inf"))


def crossings(state: DataFrame) -> DataFrame:
    """Usable market states with edge_share and direction (1: right venue higher, -1: left one, 0: not crossed)."""
    left, right = F.col("left_mid_price"), F.col("right_mid_price")
    usable = is_finite(left) & (left > 0) & is_finite(right) & (right > 0)
    for spread in (F.col("left_spread"), F.col("right_spread")):
        usable = usable & is_finite(spread) & (spread >= 0)
    edge = F.abs(left - right) - (F.col("left_spread") + F.col("right_spread")) / 2
    side = F.when(right > left, F.lit(1)).otherwise(F.lit(-1))
    return state.where(usable).select(
        "clock",
        "left_symbol",
        "left_clock_micro",
        "left_sequence",
        (edge / left).alias("edge_share"),
        F.when(edge > LEAST_EDGE * left, side).otherwise(F.lit(0)).cast("long").alias("direction"),
    )


def crossed_windows(crossed: DataFrame, config: AnalysisConfig = DEFAULT_CONFIG) -> DataFrame:
    """Maximal runs of quotes crossed in one direction, per clock and market (from `crossings`).

    on_other_clock tells whether the other clock has one of the run's left
    messages in a run of the same direction; if not, only delay made the run.
    """
    keys = ["clock", "left_symbol"]
    rows, slice_col = plan_slices(crossed, keys, "left_clock_micro", config.slice_target_rows)
    order = ["left_clock_micro", "left_sequence", "direction"]
    runs = number_runs(rows, keys, order, "direction", slice_col, run_id="_run").where("direction <> 0")
    message = ["left_symbol", "direction", "left_sequence"]
    # One row per crossed message; those without a sequence are never confirmed.
    confirmed = (
        crossed.where("direction <> 0 AND left_sequence IS NOT NULL")
        .groupBy(*message)
        .agg((F.min("clock") != F.max("clock")).alias("_both"))
        .where("_both")
    )
    return (
        runs.join(confirmed, on=message, how="left")
        .groupBy(*keys, "direction", "_run")
        .agg(
            F.min("left_clock_micro").alias("start_micro"),
            F.max("left_clock_micro").alias("end_micro"),
            F.count(F.lit(1)).alias("quotes"),
            F.max("edge_share").alias("max_edge_share"),
            F.coalesce(F.bool_or("_both"), F.lit(False)).alias("on_other_clock"),
        )
        .drop("_run")
    )


def price_changes(left: DataFrame, right: DataFrame, config: AnalysisConfig = DEFAULT_CONFIG) -> DataFrame:
    """Both venues' mid prices per clock, market and point of an even grid, where they are new.

    Only the last price before each point leaves the aggregation, so a busy
    market has no more rows than the range has points.
    """
    value = F.col("value")
    priced = _venue_rows(left, right, config).where((F.col("metric") == MID_PRICE) & is_finite(value) & (value > 0))
    point = F.greatest(F.ceil((F.col("at") - config.start_us) / GRID_US), F.lit(0))  # first one at or after the row
    last = [
        F.max_by("value", F.when(F.col("venue") == venue, F.struct("at", "sequence", "value"))).alias(venue)
        for venue in ("left", "right")
    ]
    rows = on_both_clocks(priced).where(F.col("at").isNotNull()).withColumn("point", point)
    return rows.where(F.col("point") < grid_points(config)).groupBy("clock", "market", "point").agg(*last)


def grid_points(config: AnalysisConfig) -> int:
    return -(-(config.pairing_end_us - config.start_us) // GRID_US)


def _returns(points: np.ndarray, prices: np.ndarray, size: int) -> np.ndarray:
    """Log returns between neighbouring grid points; NaN before the second price."""
    known = ~np.isnan(prices)
    held = np.r_[np.nan, prices[known]][np.searchsorted(points[known], np.arange(size), "right")]
    return np.r_[np.nan, np.log(held[1:] / held[:-1])]


def _correlation(x: np.ndarray, y: np.ndarray) -> float | None:
    if x.min() == x.max() or y.min() == y.max():
        return None
    x, y = x - x.mean(), y - y.mean()
    found = float((x @ y) / np.sqrt((x @ x) * (y @ y)))
    return found if abs(found) >= LEAST_CORRELATION else 0.0


def lead_lag(left: DataFrame, right: DataFrame, config: AnalysisConfig = DEFAULT_CONFIG) -> DataFrame:
    """Correlation of the venues' returns at time offsets, per clock, market and regime.

    A positive offset compares the left return with a later right one: a high
    correlation there means that the left venue moves first.  One task holds
    one market on one clock, which is at most one row per grid point.
    """
    size = grid_points(config)
    split = min(max(-(-(config.regime_split_us - config.start_us) // GRID_US), 0), size)
    regimes = [(CALM, 0, split), (HIGH, split, size)]

    def correlate(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("point")
        points = rows["point"].to_numpy()
        x, y = (_returns(points, rows[venue].to_numpy(float), size) for venue in ("left", "right"))
        out = []
        for regime, start, end in regimes:
            for k in OFFSETS:
                at = np.arange(max(start, -k), min(end, size - k))
                at = at[~np.isnan(x[at]) & ~np.isnan(y[at + k])]
                if len(at):
                    offset_ms = k * GRID_US // 1000
                    out.append((*rows.iloc[0][["clock", "market"]], regime, offset_ms, len(at), _correlation(x[at], y[at + k])))
        return pd.DataFrame(out, columns=["clock", "left_symbol", "regime", "offset_ms", "points", "correlation"])

    return price_changes(left, right, config).groupBy("clock", "market").applyInPandas(
        correlate, "clock string, left_symbol string, regime string, offset_ms long, points long, correlation double"
    )
