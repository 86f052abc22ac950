"""Schema-checked readers for the raw tick tables and the cadence table.

A tick table holds one row per stored message of a stream, a stream being
(exchange, symbol, metric).  Readers apply the declared schema so that a file
with missing or retyped columns is rejected up front instead of silently
producing NULLs, and they only add filters and projections Catalyst can push
into the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyarrow import fs, parquet
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lagscope.config import DEFAULT_CONFIG, MID_PRICE, AnalysisConfig
from lagscope.functions.columns import label_regime, normalize_symbol, ts_literal

TICK_SCHEMA = T.StructType(
    [
        T.StructField("event_time", T.TimestampType()),
        T.StructField("exchange", T.StringType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("metric", T.StringType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("sequence", T.LongType()),
        T.StructField("reception_time_micro", T.LongType()),
        T.StructField("extraction_time_micro", T.LongType()),
        T.StructField("is_first_update_after_resume", T.LongType()),
    ]
)

CADENCE_SCHEMA = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("metric", T.StringType()),
        T.StructField("regime", T.StringType()),
        T.StructField("q_d_arrival_p50", T.DoubleType()),
        T.StructField("q_d_extraction_p50", T.DoubleType()),
    ]
)

TICK_COLUMNS = [f.name for f in TICK_SCHEMA.fields]


class SchemaMismatchError(ValueError):
    """A stored file does not carry the declared columns and types."""


def table_path(data_dir: str, name: str) -> str:
    """Location of table `name` inside a folder of Parquet tables."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def check_schema(spark: SparkSession, path: str, schema: T.StructType) -> None:
    """Raise SchemaMismatchError unless every file at `path` declares `schema`.

    Only Parquet footers are read.  Those of a table with several files are
    read by the executors, so the driver makes the same few calls however
    many files there are.
    """
    table = spark.read.parquet(path)
    files = table.inputFiles()
    _check_fields(path, _declared(table.schema), schema)
    if len(files) < 2:
        return
    # Spark merges the footers in parallel, which finds extra and retyped columns.
    try:
        merged = spark.read.option("mergeSchema", True).parquet(path).schema
    except (PySparkException, Py4JJavaError) as error:  # the latter if an executor found the conflict
        raise SchemaMismatchError(f"{path}: {error}") from error
    _check_fields(path, _declared(merged), schema)
    # A column that only some files lack does not show in the merged schema.
    names = schema.fieldNames()
    listed = spark.createDataFrame([(f,) for f in files], "file string")
    spread = listed.repartition(max(1, min(len(files) // FOOTERS_A_TASK, 10_000)))
    lacking = spread.select("file", F.pandas_udf(_lacking(names), "string")("file").alias("missing")).where("missing <> ''")
    wrong = lacking.first()
    if wrong is not None:
        raise SchemaMismatchError(f"{wrong.file}: missing columns {wrong.missing}")


# Footers that one task reads.
FOOTERS_A_TASK = 200


def _lacking(names: list[str]) -> Callable[[pd.Series], pd.Series]:
    """A function giving the columns that each Parquet file lacks.

    A store that only Spark can open gives none; there, a column that some
    files lack reads as NULL.
    """

    def lacking(files: pd.Series) -> pd.Series:
        found = []
        for uri in files:
            try:
                filesystem, file = fs.FileSystem.from_uri(uri)
            except (pa.ArrowInvalid, pa.ArrowNotImplementedError, OSError):
                found.append("")
                continue
            declared = set(parquet.read_schema(file, filesystem=filesystem).names)
            found.append(", ".join(n for n in names if n not in declared))
        return pd.Series(found, dtype=object)

    return lacking


def _declared(schema: T.StructType) -> dict[str, T.DataType]:
    return {f.name: f.dataType for f in schema.fields}


def _check_fields(path: str, found: dict[str, T.DataType], schema: T.StructType) -> None:
    problems = []
    for field in schema.fields:
        if field.name not in found:
            problems.append(f"missing column {field.name}")
        elif found[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {found[field.name].simpleString()}, "
                f"expected {field.dataType.simpleString()}"
            )
    extra = sorted(set(found) - {f.name for f in schema.fields})
    if extra:
        problems.append(f"unexpected columns {extra}")
    if problems:
        raise SchemaMismatchError(f"{path}: " + "; ".join(problems))


def read_ticks(spark: SparkSession, path: str, validate: bool = True) -> DataFrame:
    """Read a raw tick table with the declared tick schema."""
    if validate:
        check_schema(spark, path, TICK_SCHEMA)
    return spark.read.schema(TICK_SCHEMA).parquet(path)


def read_cadence(spark: SparkSession, path: str, validate: bool = True) -> DataFrame:
    """Read the supplied per-stream cadence table."""
    if validate:
        check_schema(spark, path, CADENCE_SCHEMA)
    return spark.read.schema(CADENCE_SCHEMA).parquet(path)


def in_time_range(start_us: int, end_us: int, time_col: str = "event_time") -> Column:
    """Half-open [start, end) predicate on a timestamp column, pushable to Parquet."""
    t = F.col(time_col)
    return (t >= ts_literal(start_us)) & (t < ts_literal(end_us))


def scan_time_range(
    ticks: DataFrame, start_us: int | None = None, end_us: int | None = None
) -> DataFrame:
    """Rows of a tick table with start <= event_time < end, unchanged.

    Scanning [a, b) and [b, c) yields together exactly the rows of [a, c).
    """
    start_us = DEFAULT_CONFIG.start_us if start_us is None else start_us
    end_us = DEFAULT_CONFIG.end_us if end_us is None else end_us
    return ticks.where(in_time_range(start_us, end_us))


def scan_both_venues(
    left: DataFrame, right: DataFrame, config: AnalysisConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Mid-price rows of both venues in the pairing range, as one table.

    Columns are matched by name and repeats are kept.  Adds normalized_symbol
    (right-venue symbols with every '-' removed) and regime.
    """
    both = left.unionByName(right)
    return (
        both.where(F.col("metric") == MID_PRICE)
        .where(in_time_range(config.start_us, config.pairing_end_us))
        .withColumn("normalized_symbol", normalize_symbol("symbol", "exchange", config))
        .withColumn("regime", label_regime("event_time", config))
    )
