"""Ordered scans over window partitions that may be arbitrarily large.

A window partitioned by a stream key sends every row of a stream to one
task, and one stream may hold a third of all rows.  plan_slices counts the
rows of each window partition first.  When all are small, the plain window
runs: one scan, one shuffle.  Otherwise the large partitions are cut into
slices of a clock that is non-decreasing in the window order.  Cuts follow
the number of rows, so a dense burst gets many slices and a stray clock value
moves none.  The window runs inside each slice, and the state that crosses a
slice edge is carried by a summary with one row per slice (its last row).

With slice_col=None the operators use the plain window over the partition.
Ordering columns are ascending with NULLs first, the window default.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lagscope.config import MICROS_PER_MINUTE

SLICE = "_slice"
_UNBOUNDED = Window.unboundedPreceding
_RUNNING = (Window.unboundedPreceding, Window.currentRow)
# Slice of the rows without a clock, which come first in every window.
_NO_CLOCK = -(1 << 62)


def group_sizes(df: DataFrame, keys: Sequence[str | Column]) -> tuple[int, int]:
    """Rows of the largest group and of all; counts are combined before the shuffle."""
    groups = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"))
    largest, rows = groups.agg(F.max("_rows"), F.sum("_rows")).first()
    return largest or 0, rows or 0


def largest_group(df: DataFrame, keys: Sequence[str | Column]) -> int:
    """Rows of the largest group."""
    return group_sizes(df, keys)[0]


def deal(df: DataFrame, keys: Sequence[str], tasks: int) -> DataFrame:
    """Shuffle by `keys` to at least `tasks` tasks, or as many as the session has by default.

    Columns added afterwards are not shuffled, and windows over the keys need
    no further shuffle.  Spark joins small partitions by their compressed size,
    so the number is fixed unless one task can hold all rows.
    """
    if tasks > 1:
        return df.repartition(max(tasks, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))), *keys)
    return df.repartition(*keys)


def add_slices(df: DataFrame, partition_cols: Sequence[str], clock: str, target_rows: int) -> DataFrame:
    """Add SLICE, which grows with the clock and holds about `target_rows` rows.

    A slice is a minute of the clock, or a part of one where a partition has
    more rows than that in a minute; the parts are cut at quantiles of the
    clock.  Rows with an equal clock stay together.
    """
    c = F.col(clock)
    keys = [*partition_cols, "_clock_minute"]
    df = df.withColumn("_clock_minute", c - F.pmod(c, F.lit(MICROS_PER_MINUTE)))
    parts = -(-largest_group(df.where(c.isNotNull()), keys) // target_rows)
    part = F.lit(0)
    if parts > 1:
        ranks = [i / parts for i in range(1, parts)]
        cuts = (
            df.where(c.isNotNull())
            .groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("_rows"), F.percentile_approx(c, ranks, 10 * parts).alias("_cuts"))
            .where(F.col("_rows") > target_rows)
        )
        # Every step-th cut is enough for a minute smaller than the busiest one.
        step = F.floor(F.lit(parts) / F.ceil(F.col("_rows") / F.lit(target_rows)))
        cuts = cuts.select(*keys, F.filter("_cuts", lambda x, i: (i + 1) % step == 0).alias("_cuts"))
        df = df.join(cuts, on=keys, how="left")
        part = F.coalesce(F.size(F.filter("_cuts", lambda x: x < c)), F.lit(0))
        part = F.when(F.col("_cuts").isNotNull(), part).otherwise(F.lit(0))
    sliced = df.withColumn(SLICE, F.coalesce(F.col("_clock_minute") + part, F.lit(_NO_CLOCK)))
    return sliced.drop("_clock_minute", "_cuts")


def plan_slices(
    df: DataFrame,
    partition_cols: Sequence[str],
    clock: str,
    target_rows: int | None,
    dealt: Callable[[DataFrame, Sequence[str], int], DataFrame] = deal,
) -> tuple[DataFrame, str | None]:
    """Slice the window partitions when one of them exceeds `target_rows` rows.

    Returns the frame (with SLICE added when slicing) and the slice column
    to pass to the operators, or None for the plain window.  target_rows=None
    never slices.  Rows that need no slices come shuffled by `dealt`, to so many
    tasks that each has about `target_rows` rows at most.
    """
    if target_rows is None:
        return df, None
    largest, rows = group_sizes(df, partition_cols)
    if largest <= target_rows:
        return dealt(df, partition_cols, -(-rows // target_rows)), None
    return add_slices(df, partition_cols, clock, target_rows), SLICE


def previous_row(
    df: DataFrame,
    partition_cols: Sequence[str],
    order_cols: Sequence[str],
    payload: Mapping[str, Column],
    slice_col: str | None,
    out: str = "_prev",
) -> DataFrame:
    """Add struct column `out`: the payload of the previous row in order.

    NULL for the first row of each partition.  The payload struct itself is
    never NULL, so a NULL `out` means that there is no previous row.
    """
    record = F.struct(*[c.alias(n) for n, c in payload.items()])
    if slice_col is None:
        w = Window.partitionBy(*partition_cols).orderBy(*order_cols)
        return df.withColumn(out, F.lag(record).over(w))

    keys = list(partition_cols) + [slice_col]
    w = Window.partitionBy(*keys).orderBy(*order_cols)
    local = (
        df.withColumn("_record", record)
        .withColumn(out, F.lag("_record").over(w))
        .withColumn("_is_last", F.lead(F.lit(1)).over(w).isNull())
    )
    # The last row of each slice, handed to the slice after it.
    w_slices = Window.partitionBy(*partition_cols).orderBy(slice_col)
    carry = local.where("_is_last").select(
        *keys, F.lag("_record").over(w_slices).alias("_carry")
    )
    return (
        local.join(carry, on=keys, how="left")
        .withColumn(out, F.coalesce(F.col(out), F.col("_carry")))
        .drop("_carry", "_record", "_is_last")
    )


def number_runs(
    df: DataFrame,
    partition_cols: Sequence[str],
    order_cols: Sequence[str],
    state: str,
    slice_col: str | None,
    run_start: str = "run_start",
    run_id: str = "run_id",
) -> DataFrame:
    """Gaps and islands: number the runs of equal non-zero `state`.

    A row starts a run when its state is not 0 and differs from the previous
    row's state (0 when there is none).  run_id counts the starts up to and
    including the row, so it restarts at 1 in every partition; a row with
    state 0 ends a run and keeps the current count.
    """
    s = F.col(state)

    def starts(prev: Column) -> Column:
        return F.when((s != 0) & (F.coalesce(prev, F.lit(0)) != s), F.lit(1)).otherwise(F.lit(0))

    if slice_col is None:
        w = Window.partitionBy(*partition_cols).orderBy(*order_cols)
        return df.withColumn(run_start, starts(F.lag(s).over(w))).withColumn(
            run_id, F.sum(run_start).over(w.rowsBetween(*_RUNNING)).cast("long")
        )

    keys = list(partition_cols) + [slice_col]
    w = Window.partitionBy(*keys).orderBy(*order_cols)
    running = w.rowsBetween(*_RUNNING)
    local = (
        df.withColumn("_is_first", F.lag(F.lit(1)).over(w).isNull())
        .withColumn("_is_last", F.lead(F.lit(1)).over(w).isNull())
        .withColumn("_start_local", starts(F.lag(s).over(w)))
        .withColumn("_cum_local", F.sum("_start_local").over(running))
        .withColumn("_first_state", F.first(s).over(running))
    )
    # Per slice (from its last row): first and last state, starts counted as
    # if the slice began the partition; then fix the first row's start with
    # the previous slice's last state and sum the starts of earlier slices.
    w_slices = Window.partitionBy(*partition_cols).orderBy(slice_col)
    first = F.col("_first_state")
    first_local = F.when(first != 0, F.lit(1)).otherwise(F.lit(0))
    first_fixed = F.when(
        (first != 0) & (F.coalesce(F.lag(s).over(w_slices), F.lit(0)) != first), F.lit(1)
    ).otherwise(F.lit(0))
    carry = (
        local.where("_is_last")
        .select(*keys, s, "_first_state", "_cum_local")
        .withColumn("_first_local", first_local)
        .withColumn("_first_fixed", first_fixed)
        .withColumn("_slice_starts", F.col("_cum_local") - F.col("_first_local") + F.col("_first_fixed"))
        .withColumn(
            "_carry_starts",
            F.coalesce(F.sum("_slice_starts").over(w_slices.rowsBetween(_UNBOUNDED, -1)), F.lit(0)),
        )
        .select(*keys, "_first_local", "_first_fixed", "_carry_starts")
    )
    joined = local.drop("_first_state").join(carry, on=keys, how="left")
    return (
        joined.withColumn(
            run_start,
            F.when(F.col("_is_first"), F.col("_first_fixed")).otherwise(F.col("_start_local")),
        )
        .withColumn(
            run_id,
            (F.col("_carry_starts") + F.col("_cum_local") - F.col("_first_local") + F.col("_first_fixed")).cast(
                "long"
            ),
        )
        .drop(
            "_is_first", "_is_last", "_start_local", "_cum_local", "_first_local", "_first_fixed", "_carry_starts"
        )
    )


def last_non_null(
    df: DataFrame,
    partition_cols: Sequence[str],
    order_cols: Sequence[str],
    value: Column,
    slice_col: str | None,
    out: str,
) -> DataFrame:
    """Add `out`: the last non-null `value` at or before each row in order.

    This is the running state behind an as-of match: rows of the other side
    carry a value, the rows looking for a match carry NULL.
    """
    return last_non_nulls(df, partition_cols, order_cols, {out: value}, slice_col)


def last_non_nulls(
    df: DataFrame,
    partition_cols: Sequence[str],
    order_cols: Sequence[str],
    values: Mapping[str, Column],
    slice_col: str | None,
) -> DataFrame:
    """`last_non_null` for several values (name -> value) in one ordered pass."""
    keys = list(partition_cols) + ([slice_col] if slice_col else [])
    w = Window.partitionBy(*keys).orderBy(*order_cols)
    local = df.withColumns({out: F.last(v, ignorenulls=True).over(w.rowsBetween(*_RUNNING)) for out, v in values.items()})
    if slice_col is None:
        return local

    local = local.withColumn("_is_last", F.lead(F.lit(1)).over(w).isNull())
    w_slices = Window.partitionBy(*partition_cols).orderBy(slice_col).rowsBetween(_UNBOUNDED, -1)
    carried = {out: f"_carry_{out}" for out in values}
    carry = local.where("_is_last").select(
        *keys, *[F.last(out, ignorenulls=True).over(w_slices).alias(name) for out, name in carried.items()]
    )
    return (
        local.join(carry, on=keys, how="left")
        .withColumns({out: F.coalesce(out, name) for out, name in carried.items()})
        .drop(*carried.values(), "_is_last")
    )


def sums_of_earlier(
    df: DataFrame,
    partition_cols: Sequence[str],
    order_cols: Sequence[str],
    values: Mapping[str, Column],
    slice_col: str | None,
) -> DataFrame:
    """Add, per entry of `values` (name -> value), the sum over all earlier rows in order; 0 for the first row."""
    keys = list(partition_cols) + ([slice_col] if slice_col else [])
    earlier = Window.partitionBy(*keys).orderBy(*order_cols).rowsBetween(_UNBOUNDED, -1)
    zero = F.lit(0)
    local = df.withColumns({out: F.coalesce(F.sum(v).over(earlier), zero) for out, v in values.items()})
    if slice_col is None:
        return local
    w_slices = Window.partitionBy(*partition_cols).orderBy(slice_col).rowsBetween(_UNBOUNDED, -1)
    totals = df.groupBy(*keys).agg(*[F.sum(v).alias(f"_carry_{out}") for out, v in values.items()])
    carry = totals.select(*keys, *[F.sum(f"_carry_{out}").over(w_slices).alias(f"_carry_{out}") for out in values])
    return (
        local.join(carry, on=keys, how="left")
        .withColumns({out: F.col(out) + F.coalesce(f"_carry_{out}", zero) for out in values})
        .drop(*[f"_carry_{out}" for out in values])
    )
