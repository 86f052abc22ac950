"""Grouped aggregation with quantiles that a very large group cannot overload.

Spark's exact quantile merges all distinct values of a group in one task.
That is the fastest way while a group has few of them, however many rows share
them.  When a group has more than MAX_GROUP_ROWS distinct values, the quantiles are found in two passes that spread every group:
approximate quantiles bracket the exact one, rows below the bracket are
counted, and only the few values inside it are ranked.  Both ways give the
value at rank ceil(p n).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lagscope.functions.quantiles import APPROX_ACCURACY, quantiles
from lagscope.operators.sliced import largest_group

# Distinct values that one task may hold for a group.
MAX_GROUP_ROWS = 2_000_000
# Half the width of a bracket, as a share of the group; three times the error
# of an approximate quantile.
_MARGIN = 3 / APPROX_ACCURACY


def _join_groups(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on group keys; a null key matches a null key."""
    renamed = right.withColumnsRenamed({k: f"_key_{k}" for k in keys})
    same = F.lit(True)
    for k in keys:
        same = same & left[k].eqNullSafe(renamed[f"_key_{k}"])
    return left.join(renamed, same, how).drop(*[f"_key_{k}" for k in keys])


def spread_quantiles(df: DataFrame, keys: Sequence[str], column: str, ps: Sequence[float], out: str) -> DataFrame:
    """Keys and array `out` of exact quantiles; groups without values are absent."""
    values = df.where(F.col(column).isNotNull()).select(*keys, F.col(column).alias("_value"))
    around = [max(0.0, p - _MARGIN) for p in ps] + [min(1.0, p + _MARGIN) for p in ps]
    brackets = values.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_rows"), F.percentile_approx("_value", around, APPROX_ACCURACY).alias("_edges")
    )
    marked = _join_groups(values, brackets, keys)
    edge = F.col("_edges")
    below = marked.groupBy(*keys).agg(
        F.array(*[F.count_if(F.col("_value") < edge[i]) for i in range(len(ps))]).alias("_below")
    )
    inside = [
        F.when((F.col("_value") >= edge[i]) & (F.col("_value") <= edge[i + len(ps)]), F.lit(i)) for i in range(len(ps))
    ]
    near = (
        marked.select(*keys, "_rows", "_value", F.explode(F.array_compact(F.array(*inside))).alias("_at"))
        .groupBy(*keys, "_at", "_rows", "_value")
        .agg(F.count(F.lit(1)).alias("_copies"))
    )
    order = Window.partitionBy(*keys, "_at").orderBy("_value").rowsBetween(Window.unboundedPreceding, 0)
    p = F.array(*[F.lit(float(p)) for p in ps])
    ranked = _join_groups(near.withColumn("_upto", F.sum("_copies").over(order)), below, keys)
    rank = F.greatest(F.lit(1), F.ceil(F.col("_rows") * F.get(p, F.col("_at"))))
    reached = ranked.where(F.col("_upto") + F.get("_below", F.col("_at")) >= rank)
    found = reached.groupBy(*keys, "_at").agg(F.min("_value").cast("double").alias("_value"))
    in_order = F.array_sort(F.collect_list(F.struct("_at", "_value")))
    return found.groupBy(*keys).agg(F.transform(in_order, lambda x: x["_value"]).alias(out))


def _fits_one_task(df: DataFrame, keys: Sequence[str], columns: Sequence[str], limit: int) -> bool:
    """Whether no group has more than about `limit` distinct values in one of `columns`."""
    if largest_group(df, keys) <= limit:
        return True
    distinct = df.groupBy(*keys).agg(*[F.approx_count_distinct(c).alias(f"_{i}") for i, c in enumerate(columns)])
    return max(distinct.agg(*[F.max(f"_{i}") for i in range(len(columns))]).first()) <= limit


def aggregate_with_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    wanted: Mapping[str, tuple[str, Sequence[float]]],
    *others: Column,
    exact: bool = True,
    max_group_rows: int = MAX_GROUP_ROWS,
) -> DataFrame:
    """Group by `keys`; add `others` and, per entry of `wanted`, an array of quantiles.

    `wanted` maps an output name to (column, ranks).  A group without values
    has NULL there.  exact=False gives approximate quantiles in one pass.
    """
    if not exact or _fits_one_task(df, keys, [column for column, _ in wanted.values()], max_group_rows):
        arrays = [quantiles(column, ps, exact).alias(name) for name, (column, ps) in wanted.items()]
        return df.groupBy(*keys).agg(*others, *arrays)
    out = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_group_rows"), *others)
    for name, (column, ps) in wanted.items():
        out = _join_groups(out, spread_quantiles(df, keys, column, ps, name), keys, "left")
    return out.drop("_group_rows")
