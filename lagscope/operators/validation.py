"""Ingest validation: quarantine unusable tick rows and count what timing drops."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lagscope.config import DEFAULT_CONFIG, AnalysisConfig
from lagscope.sources.ticks import TICK_COLUMNS, in_time_range

REQUIRED = ["event_time", "exchange", "symbol", "metric", "reception_time_micro"]


def quarantine_reason(venue: str) -> Column:
    """Why a row is unusable, as '; '-joined checks, or NULL for a usable row."""
    checks = [F.when(F.col(c).isNull(), F.lit(f"null {c}")) for c in REQUIRED]
    checks.append(
        F.when(
            F.col("exchange").isNotNull() & (F.col("exchange") != F.lit(venue)),
            F.lit(f"exchange is not {venue}"),
        )
    )
    reason = F.concat_ws("; ", *checks)
    return F.when(reason != "", reason)


def tag_rows(ticks: DataFrame, source_table: str, venue: str) -> DataFrame:
    return ticks.withColumn("source_table", F.lit(source_table)).withColumn(
        "quarantine_reason", quarantine_reason(venue)
    )


def ingest_report(
    tagged: DataFrame, source_tables: list[str], config: AnalysisConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Per source table: rows read, quarantined, and what the timing jobs will drop.

    Every table of `source_tables` has a row, also an empty one.

    rows_repeated is rows minus distinct rows over the nine tick columns
    among usable rows (NULL equal to NULL), counted through one grouping
    with partial aggregation rather than a global distinct.
    """
    usable = F.col("quarantine_reason").isNull()
    copies = (
        tagged.where(usable)
        .groupBy("source_table", *TICK_COLUMNS)
        .agg(F.count(F.lit(1)).alias("_copies"))
        .groupBy("source_table")
        .agg((F.sum("_copies") - F.count(F.lit(1))).cast("long").alias("rows_repeated"))
    )
    counts = tagged.groupBy("source_table").agg(
        F.count(F.lit(1)).alias("rows_read"),
        F.sum(F.when(~usable, 1).otherwise(0)).cast("long").alias("rows_quarantined"),
        F.sum(F.when(usable & in_time_range(config.start_us, config.end_us), 1).otherwise(0))
        .cast("long")
        .alias("rows_in_hour"),
        F.sum(F.when(usable & F.col("extraction_time_micro").isNull(), 1).otherwise(0))
        .cast("long")
        .alias("rows_null_extraction"),
    )
    names = tagged.sparkSession.createDataFrame([(name,) for name in source_tables], "source_table string")
    return (
        names.join(counts, on="source_table", how="left")
        .join(copies, on="source_table", how="left")
        .fillna(0)
        .select("source_table", "rows_read", "rows_quarantined", "rows_in_hour", "rows_null_extraction", "rows_repeated")
    )
