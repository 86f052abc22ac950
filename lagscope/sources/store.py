"""Storing derived tables partitioned by event hour and clustered by keys.

Tables live under a storage root that every executor can reach: the folder
the cluster names in spark.checkpoint.dir.  Writing a table and reading it
back also cuts the lineage between jobs, so a lost executor only recomputes
work since the last stored table.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

HOUR_COLUMN = "event_hour"

APPEND = "append"
REPLACE = "replace"
REWRITE = "rewrite"


def _checkpoint_dir(spark: SparkSession) -> str | None:
    found = spark.sparkContext.getCheckpointDir()
    if found:
        return found
    return spark.conf.get("spark.checkpoint.dir", None) or None


def storage_root(spark: SparkSession) -> str:
    """The shared folder for stored tables: the session's checkpoint folder.

    When none is configured and Spark runs in local mode (one machine), a
    fresh local folder is configured as the checkpoint folder.  On a cluster
    an unset spark.checkpoint.dir is an error: a machine-local folder would
    not be visible to other executors.
    """
    found = _checkpoint_dir(spark)
    if found:
        return found.rstrip("/")
    master = spark.sparkContext.master
    if master.startswith("local"):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="lagscope-checkpoints-"))
        return _checkpoint_dir(spark).rstrip("/")
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")


def new_store_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder under the storage root for one run of a job."""
    return f"{storage_root(spark)}/lagscope/{label}-{uuid.uuid4().hex}"


def hour_label(time_col: str = "event_time") -> F.Column:
    """UTC hour of a timestamp as 'yyyy-MM-dd-HH', the partition value."""
    return F.date_format(
        F.to_utc_timestamp(F.col(time_col), F.current_timezone()), "yyyy-MM-dd-HH"
    )


def write_hourly_clustered(
    df: DataFrame,
    path: str,
    cluster_by: Sequence[str],
    mode: str = REPLACE,
    time_col: str = "event_time",
    sub_partitions: Sequence[str] = (),
    by_range: bool = False,
) -> None:
    """Write `df` partitioned by the UTC hour of `time_col`, sorted by keys.

    Each task's rows are sorted by hour and keys.  By default they are written
    from the partitioning the producing job already has, with no extra
    shuffle, which suits tables that one run writes and reads.  by_range first
    deals the rows into ranges of hour, keys and time: each file then covers
    few keys, a busy key fills several files, and an hour has no more files
    than it needs.  That pays for tables that are kept and read often.

    mode 'append' adds rows; mode 'replace' overwrites only the partitions
    present in `df` and leaves the others untouched; mode 'rewrite' puts `df`
    in the place of the whole table.  sub_partitions are
    existing columns that partition each hour further (for instance a
    minute or a pairing chunk), so that replace can target part of an hour.
    """
    if mode not in (APPEND, REPLACE, REWRITE):
        raise ValueError(f"unknown write mode {mode!r}")
    parts = [HOUR_COLUMN] + list(sub_partitions)
    keys = [F.col(c) for c in parts] + [F.col(c) for c in cluster_by]
    out = df.withColumn(HOUR_COLUMN, hour_label(time_col))
    if by_range:
        out = out.repartitionByRange(*keys, F.col(time_col))
    out = out.sortWithinPartitions(*keys)
    writer = out.write.partitionBy(*parts).option("partitionOverwriteMode", "static" if mode == REWRITE else "dynamic")
    writer = writer.option("compression", "zstd")
    writer.mode("append" if mode == APPEND else "overwrite").parquet(path)


def hour_of_micros(micros: int) -> str:
    """The partition value of the UTC hour that holds a time in microseconds."""
    return datetime.fromtimestamp(micros // 1_000_000, timezone.utc).strftime("%Y-%m-%d-%H")


def read_hourly(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    sub_partitions: Sequence[str] = (),
    start_us: int | None = None,
    end_us: int | None = None,
) -> DataFrame:
    """Read a table written by write_hourly_clustered with its own schema.

    sub_partitions must be columns of `schema`; they are read back from the
    folder names.  start_us and end_us (half-open, microseconds) open only the
    hours that the range touches.
    """
    fields = [f for f in schema.fields if f.name not in sub_partitions]
    parts = [f for f in schema.fields if f.name in sub_partitions]
    full = T.StructType(fields + [T.StructField(HOUR_COLUMN, T.StringType())] + parts)
    rows = spark.read.schema(full).parquet(path)
    if start_us is not None:
        rows = rows.where(F.col(HOUR_COLUMN) >= hour_of_micros(start_us))
    if end_us is not None:
        rows = rows.where(F.col(HOUR_COLUMN) <= hour_of_micros(end_us - 1))
    return rows.select(*schema.fieldNames())


class TableStore:
    """Named derived tables under one folder.

    `save` writes and returns the table as read back, so later jobs start
    from stored data instead of recomputing the lineage.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def fresh(cls, spark: SparkSession, label: str = "run") -> "TableStore":
        return cls(spark, new_store_dir(spark, label))

    @classmethod
    def named(cls, spark: SparkSession, name: str) -> "TableStore":
        """A lasting store: every run that gives this name finds the same tables."""
        return cls(spark, f"{storage_root(spark)}/lagscope/named/{name}")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def keep(self, df: DataFrame, name: str) -> DataFrame:
        """Store an intermediate result as it is, and return it as read back.

        For results with several readers, which would each compute them again.
        """
        df.write.mode("overwrite").parquet(self.path(name))
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def save(
        self,
        df: DataFrame,
        name: str,
        cluster_by: Sequence[str],
        mode: str = REPLACE,
        time_col: str = "event_time",
        sub_partitions: Sequence[str] = (),
        by_range: bool = False,
    ) -> DataFrame:
        schema = df.schema
        write_hourly_clustered(df, self.path(name), cluster_by, mode, time_col, sub_partitions, by_range)
        return self.load(name, schema, sub_partitions)

    def load(
        self,
        name: str,
        schema: T.StructType,
        sub_partitions: Sequence[str] = (),
        start_us: int | None = None,
        end_us: int | None = None,
    ) -> DataFrame:
        return read_hourly(self.spark, self.path(name), schema, sub_partitions, start_us, end_us)
