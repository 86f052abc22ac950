"""Shards that all hold the same mixture of sources.

Proportional stratified interleaving: the rows of each source are shuffled by
a seeded hash and ranked.  Rank over source size is a row's place between 0
and 1; sorting all rows by it interleaves the sources evenly, and equal cuts
of that order give shards of the same mixture, with row counts at most one
apart.

Ranks are counted in cells of a bounded number of rows plus the sizes of the
cells before, so neither a large source nor the whole order meets in one task.

A null source is a source of its own; null texts have no bytes.  Rows that
are equal in id and text may swap places.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lagscope.llm.common import read_table, stored

SHARDS = 16
SEED = 17
# Rows ranked together in one task, about.
CELL_ROWS = 10_000


def _ranked(rows: DataFrame, within: list[str], order: list[str], rank: str) -> DataFrame:
    """Rank (from 0) of each row among those equal in `within`, by cell and order."""
    cells = rows.groupBy(*within, "cell").agg(F.count("*").alias("rows"))
    before = Window.partitionBy(*within).orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    starts = cells.select(*within, "cell", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("start"))
    inside = Window.partitionBy(*within, "cell").orderBy(*order)
    numbered = rows.withColumn(rank, F.row_number().over(inside) - 1)
    return numbered.join(starts, [*within, "cell"]).withColumn(rank, F.col(rank) + F.col("start")).drop("start", "cell")


def interleaved_shards(docs: DataFrame, shards: int = SHARDS, seed: int = SEED) -> DataFrame:
    """doc_id, size (bytes of text plus one), text_crc32, shard and slot of every row."""
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(
        "doc_id",
        F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("source"),
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
    )
    rows = stored(rows.withColumn("key", F.xxhash64(F.lit(seed), "doc_id", "text_crc32")), "shard-rows")
    total = rows.count()
    cells = 1 + total // CELL_ROWS
    sizes = rows.groupBy("source").agg(F.count("*").alias("source_rows"))
    order = ["key", "doc_id", "size", "source"]
    shuffled = _ranked(rows.withColumn("cell", F.pmod("key", F.lit(cells))), ["source"], order, "rank")
    placed = shuffled.join(sizes, "source").withColumn("place", (F.col("rank") + 0.5) / F.col("source_rows"))
    placed = stored(
        placed.withColumn("cell", F.floor(F.col("place") * cells)).drop("rank", "source_rows"), "shard-places"
    )
    # One row per cell, not per document, is summed up over the whole table.
    ordered = _ranked(placed, [], ["place", *order], "position")
    shard = F.expr(f"position * {shards} div {max(total, 1)}")
    first = F.expr(f"(shard * {total} + {shards - 1}) div {shards}")
    return ordered.withColumn("shard", shard).select(
        "doc_id", "size", "text_crc32", F.col("shard").cast("int").alias("shard"), (F.col("position") - first).alias("slot")
    )


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document; row counts differ by one at most."""
    placed = interleaved_shards(read_table(spark, data_dir, "documents"))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
