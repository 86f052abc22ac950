"""Drift of a stream's extraction clock, told apart from real delay.

Real delay is never negative, so a drifting clock shows in the smallest lags:
they follow a straight line.  That line is the one below all points of the
lag over time that lies closest to them on average.  Its distance to the
points only depends on its height at their mean time, so it is the edge of
their lower convex hull at that time.  Hulls merge: the hull of the corners of
several hulls is the hull of all their points.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lagscope.config import DEFAULT_CONFIG, AnalysisConfig
from lagscope.operators.grouped_quantiles import aggregate_with_quantiles
from lagscope.operators.joins import bounded_broadcast
from lagscope.operators.timing import STREAM_KEYS, timing_input

NEGLIGIBLE_US = 0.001
_HULL_SCHEMA = "exchange string, symbol string, metric string, x long, y long"


def hull_corners(points: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Corners of the lower convex hull, left to right."""
    corners: list[tuple[int, int]] = []
    for x, y in sorted(points):
        if corners and corners[-1][0] == x:
            continue  # the lowest of equal x came first
        while len(corners) > 1:
            (x0, y0), (x1, y1) = corners[-2:]
            if (y1 - y0) * (x - x0) < (y - y0) * (x1 - x0):
                break
            corners.pop()
        corners.append((x, y))
    return corners


def _merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One hull per stream from any number of batches; only corners are held."""
    hulls: dict[tuple, list[tuple[int, int]]] = {}
    for rows in batches:
        for stream, part in rows.groupby(STREAM_KEYS, sort=False):
            hulls[stream] = hull_corners(hulls.get(stream, []) + list(zip(part["x"].tolist(), part["y"].tolist())))
    corners = [(*stream, x, y) for stream, hull in hulls.items() for x, y in hull]
    yield pd.DataFrame(corners, columns=[*STREAM_KEYS, "x", "y"])


def lower_hulls(points: DataFrame) -> DataFrame:
    """Corners (x, y) of each stream's lower hull; only the corners of each task's hulls are shuffled."""
    partial = points.mapInPandas(_merge, _HULL_SCHEMA)
    return partial.repartition(*STREAM_KEYS).mapInPandas(_merge, _HULL_SCHEMA)


def stream_floors(points: DataFrame) -> DataFrame:
    """Per stream: a point (x0, y0) of its floor, the slope, and the first x.

    Where the mean time falls on a corner, every slope between those of the two
    edges is equally good, and the one nearest to 0 is taken.
    """
    exact = lambda c: F.col(c).cast("decimal(18,0)")
    totals = points.groupBy(*STREAM_KEYS).agg(
        F.count(F.lit(1)).alias("messages"), F.sum(exact("x")).alias("_sum"), F.min("x").alias("first_x")
    )
    along = Window.partitionBy(*STREAM_KEYS).orderBy("x")
    rise = (F.lead("y").over(along) - F.col("y")) / (F.lead("x").over(along) - F.col("x"))
    edges = lower_hulls(points).withColumn("_next_x", F.lead("x").over(along)).withColumn("_after", rise)
    edges = edges.withColumn("_before", F.lag("_after").over(along)).join(totals, STREAM_KEYS)
    reached = exact("x") * exact("messages")
    ends = exact("_next_x") * exact("messages")
    here = edges.where((reached <= F.col("_sum")) & (F.col("_next_x").isNull() | (F.col("_sum") < ends)))
    nearest = F.when(F.col("_before") > 0, F.col("_before")).when(F.col("_after") < 0, F.col("_after")).otherwise(0.0)
    slope = F.when(reached == F.col("_sum"), nearest).otherwise(F.col("_after"))
    return here.select(
        *STREAM_KEYS, "messages", "first_x", F.col("x").alias("x0"), F.col("y").alias("y0"), slope.alias("slope")
    )


def _without_noise(value: Column) -> Column:
    return F.when(F.abs(value) < NEGLIGIBLE_US, F.lit(0.0)).otherwise(value)


def lag_points(messages: DataFrame, config: AnalysisConfig = DEFAULT_CONFIG) -> DataFrame:
    """Unclamped lag (y) over reception time since the start of the range (x)."""
    reception = F.col("reception_time_micro")
    return timing_input(messages, config).select(
        *STREAM_KEYS, (reception - config.start_us).alias("x"), (F.col("extraction_time_micro") - reception).alias("y")
    )


def clock_skew_by_stream(points: DataFrame, floors: DataFrame, config: AnalysisConfig = DEFAULT_CONFIG) -> DataFrame:
    """Clock drift, floor and delay above the floor of each stream."""
    height = lambda x: F.col("y0") + F.col("slope") * (F.col(x) - F.col("x0"))
    floors = floors.withColumn("_floor", height("first_x"))
    kept = [*STREAM_KEYS, "messages", "slope", "_floor"]
    delays = points.join(bounded_broadcast(floors), STREAM_KEYS).select(*kept, (F.col("y") - height("x")).alias("_delay"))
    found = aggregate_with_quantiles(delays, kept, {"_q": ("_delay", [0.5, 0.95])}, exact=config.exact_quantiles)
    return found.select(
        *STREAM_KEYS,
        "messages",
        (F.col("slope") * 1_000_000).alias("drift_ppm"),
        _without_noise(F.col("_floor")).alias("floor_micro"),
        _without_noise(F.col("_q")[0]).alias("median_delay_micro"),
        _without_noise(F.col("_q")[1]).alias("p95_delay_micro"),
    )
