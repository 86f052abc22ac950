"""Quantile aggregates.

Exact quantiles follow one rule everywhere: the quantile at rank p of n
values is the value at position ceil(p * n) in ascending order, returned as
a double, and NULL for a group without values.  Spark's percentile_disc
implements that rule with a value -> count map that is combined map-side,
so its memory is bounded by the distinct values of a group, not its rows.

Approximate quantiles use the Greenwald-Khanna summary behind
percentile_approx, or mergeable KLL sketches that can be stored and rolled up.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Rank resolution of percentile_approx: 1 / 10000 of the group size.
APPROX_ACCURACY = 10000


def _ranks_sql(ps: Sequence[float]) -> str:
    return "array(" + ", ".join(repr(float(p)) for p in ps) + ")"


def exact_quantile(column: str, p: float) -> Column:
    """Value at rank ceil(p n) of a column's non-null values, as double."""
    return F.expr(f"percentile_disc({float(p)!r}) WITHIN GROUP (ORDER BY `{column}`)").cast("double")


def exact_quantiles(column: str, ps: Sequence[float]) -> Column:
    """Array of exact quantiles at several ranks from one value -> count map."""
    return F.expr(f"percentile_disc({_ranks_sql(ps)}) WITHIN GROUP (ORDER BY `{column}`)").cast(
        "array<double>"
    )


def approx_quantile(column: str, p: float, accuracy: int = APPROX_ACCURACY) -> Column:
    """Bounded-error quantile (rank error about n / accuracy), as double."""
    return F.percentile_approx(F.col(column), float(p), accuracy).cast("double")


def approx_quantiles(column: str, ps: Sequence[float], accuracy: int = APPROX_ACCURACY) -> Column:
    return F.percentile_approx(F.col(column), [float(p) for p in ps], accuracy).cast("array<double>")


def quantile(column: str, p: float, exact: bool = True) -> Column:
    return exact_quantile(column, p) if exact else approx_quantile(column, p)


def quantiles(column: str, ps: Sequence[float], exact: bool = True) -> Column:
    return exact_quantiles(column, ps) if exact else approx_quantiles(column, ps)


DECILES = [k / 10 for k in range(1, 10)]
