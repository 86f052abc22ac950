"""Input tables of the jobs, read from a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lagscope.sources.store import TableStore
from lagscope.sources.ticks import read_cadence, read_ticks, table_path

LEFT_TABLE = "binance_ticks"
RIGHT_TABLE = "kucoin_ticks"
CADENCE_TABLE = "cadence_limits"


def left_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_ticks(spark, table_path(data_dir, LEFT_TABLE))


def right_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_ticks(spark, table_path(data_dir, RIGHT_TABLE))


def cadence_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_cadence(spark, table_path(data_dir, CADENCE_TABLE))


def store_for(spark: SparkSession, store: TableStore | None, label: str) -> TableStore:
    return store if store is not None else TableStore.fresh(spark, label)
