"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest side, in rows, that is ever broadcast to every executor.
BROADCAST_ROW_LIMIT = 200_000


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark `df` for broadcast only when it provably has at most max_rows rows.

    The check counts at most max_rows + 1 rows, so it stays cheap on a large
    input; a larger side is left to a shuffled join.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
