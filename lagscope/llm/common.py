"""Helpers shared by the text operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lagscope.sources.store import new_store_dir


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write `df` to the shared checkpoint folder and return it as read back.

    Cuts the lineage: what follows neither recomputes the input nor depends
    on the executors that produced it.
    """
    spark = df.sparkSession
    path = new_store_dir(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def fresh_name(df: DataFrame, base: str) -> str:
    """A column name that `df` does not have (names differ beyond case)."""
    taken = {c.lower() for c in df.columns}
    while base.lower() in taken:
        base += "_"
    return base


def id_remainder(modulus: int, column: str = "doc_id") -> Column:
    """crc32 of the id as text, modulo `modulus`: a stable split of the rows."""
    return F.crc32(F.coalesce(F.col(column).cast("string"), F.lit(""))) % modulus


def with_new_text(df: DataFrame, text: Column) -> DataFrame:
    """`df` with `text` replaced where the new one is not null.

    n_chars, where present, becomes the length of a replaced text.
    """
    name = fresh_name(df, "new_text")
    df = df.withColumn(name, text)
    replaced = F.col(name).isNotNull()
    if "n_chars" in df.columns:
        length = F.length(name).cast(df.schema["n_chars"].dataType)
        df = df.withColumn("n_chars", F.when(replaced, length).otherwise(F.col("n_chars")))
    return df.withColumn("text", F.coalesce(name, "text")).drop(name)
