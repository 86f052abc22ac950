"""Counting message pairs that the pipeline hands over in the wrong order.

Two messages are inverted when one was received first and the other extracted
first.  All pairs count, however far apart in time, but no pairs are formed.

A market small enough for one task is counted there by sorting, digit by digit
of the position in reception order.  A larger one is cut into ranges on either
clock, and its pairs fall into three kinds: pairs in one reception range and
pairs in one extraction range are counted inside that range; of pairs apart on
both clocks only the sizes of the ranges matter, which are few.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lagscope.config import DEFAULT_CONFIG, AnalysisConfig
from lagscope.functions.columns import strip_dashes
from lagscope.operators.sliced import SLICE, add_slices, largest_group

MARKET = ["left_symbol", "metric"]
_ROWS = "left_symbol string, metric string, regime string, is_right boolean, r long, e long, r_range long, e_range long, n long"


def inversions(r: np.ndarray, e: np.ndarray, is_right: np.ndarray, group: np.ndarray) -> np.ndarray:
    """For every row, the right rows of its group that come before it on one clock and after it on the other.

    Positions in r order are compared bit by bit: two rows first differ in one
    bit, inside a block that shares the higher ones.  Ordered by e, running
    counts of such blocks tell how many rows lie on the wrong side.
    """
    rows = np.lexsort((e, r, group))
    e, is_right, group = e[rows], is_right[rows], group[rows]
    place = np.arange(len(rows))
    first = np.searchsorted(group, group)  # of each group
    rank = place - first
    counts = np.zeros(len(rows), np.int64)
    for level in range(int(rank.max(initial=0)).bit_length()):
        bit = (rank >> level) & 1
        block = first + ((rank >> (level + 1)) << (level + 1))
        # Equal e: earlier right rows, then others, then later right rows, so ties never count.
        order = np.lexsort((np.where(is_right, 2 * bit, 1), e, block))
        blocks, bits, right = block[order], bit[order], is_right[order]
        start, end = np.searchsorted(blocks, blocks), np.searchsorted(blocks, blocks, "right")
        early = np.r_[0, np.cumsum(right & (bits == 0))]
        late = np.r_[0, np.cumsum(right & (bits == 1))]
        above = early[end] - early[place + 1]  # received before, extracted after
        below = late[place] - late[start]  # received after, extracted before
        counts[order] += np.where(bits == 1, above, below)
    out = np.empty_like(counts)
    out[rows] = counts
    return out


def _codes(*columns: Iterable) -> np.ndarray:
    """One number for every different combination."""
    return pd.MultiIndex.from_arrays(columns).factorize()[0]


def _counted(count: Callable[[pd.DataFrame], np.ndarray]) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def add(rows: pd.DataFrame) -> pd.DataFrame:
        return rows.assign(n=rows["n"] + count(rows))

    return add


def _inside(rows: pd.DataFrame) -> np.ndarray:
    group = np.zeros(len(rows), np.int64)
    return inversions(rows["r"].to_numpy(), rows["e"].to_numpy(), rows["is_right"].to_numpy(bool), group)


def _inside_but_apart_on_reception(rows: pd.DataFrame) -> np.ndarray:
    columns = rows["r"].to_numpy(), rows["e"].to_numpy(), rows["is_right"].to_numpy(bool)
    return _inside(rows) - inversions(*columns, _codes(rows["r_range"]))


def inverted_partners(rows: DataFrame, target_rows: int | None) -> DataFrame:
    """`rows` (columns of _ROWS) with n, the number of right rows each one is inverted with."""
    if target_rows is None or largest_group(rows, MARKET) <= target_rows:
        return rows.groupBy(*MARKET).applyInPandas(_counted(_inside), _ROWS)
    for clock in ("r", "e"):
        rows = add_slices(rows, MARKET, clock, target_rows).drop(f"{clock}_range").withColumnRenamed(SLICE, f"{clock}_range")
    rows = rows.select(*[field.split()[0] for field in _ROWS.split(", ")])
    near = rows.groupBy(*MARKET, "r_range").applyInPandas(_counted(_inside), _ROWS)
    near = near.groupBy(*MARKET, "e_range").applyInPandas(_counted(_inside_but_apart_on_reception), _ROWS)
    cells = rows.groupBy(*MARKET, "r_range", "e_range").agg(F.count_if("is_right").alias("right_rows"))
    others = cells.where("right_rows > 0").select(*MARKET, F.col("r_range").alias("r2"), F.col("e_range").alias("e2"), "right_rows")
    apart = ((F.col("r2") < F.col("r_range")) & (F.col("e2") > F.col("e_range"))) | (
        (F.col("r2") > F.col("r_range")) & (F.col("e2") < F.col("e_range"))
    )
    far = (
        cells.drop("right_rows").join(others, MARKET).where(apart)
        .groupBy(*MARKET, "r_range", "e_range")
        .agg(F.sum("right_rows").alias("far"))
    )
    joined = near.join(far, [*MARKET, "r_range", "e_range"], "left")
    return joined.withColumn("n", F.col("n") + F.coalesce("far", F.lit(0))).drop("far")


def venue_order_inversions(left: DataFrame, right: DataFrame, config: AnalysisConfig = DEFAULT_CONFIG) -> DataFrame:
    """Inverted pairs per left symbol, metric and regime, from the timing tables of both venues.

    Only markets with messages of the metric on both venues are listed.
    """
    def side(timing: DataFrame, symbol: F.Column, is_right: bool) -> DataFrame:
        nothing = F.lit(0).cast("long")
        return timing.select(
            symbol.alias("left_symbol"), "metric", "regime", F.lit(is_right).alias("is_right"),
            F.col("reception_time_micro").alias("r"), F.col("extraction_time_micro").alias("e"),
            nothing.alias("r_range"), nothing.alias("e_range"), nothing.alias("n"),
        )

    both = side(left, F.col("symbol"), False).unionByName(side(right, strip_dashes("symbol"), True))
    shared = both.groupBy(*MARKET).agg(F.count_if("is_right").alias("b"), F.count_if(~F.col("is_right")).alias("a"))
    rows = both.join(shared.where("a > 0 AND b > 0").select(*MARKET), MARKET)
    counted = inverted_partners(rows, config.slice_target_rows).where(~F.col("is_right"))
    return counted.groupBy(*MARKET, "regime").agg(
        F.count(F.lit(1)).alias("left_messages"),
        F.sum("n").alias("inversions"),
        F.count_if(F.col("n") > 0).alias("inverted_messages"),
        (F.count_if(F.col("n") > 0) / F.count(F.lit(1))).alias("inverted_share"),
    )
