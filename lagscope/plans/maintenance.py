"""Storage and maintenance jobs: clustered writes, ingest checks, backfills, merges."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lagscope.config import DEFAULT_CONFIG, AnalysisConfig
from lagscope.operators.asof import PAIR_CLUSTER, RECEPTION, asof_pairs, chunk_of, pair_schema, pairing_rows
from lagscope.operators.clean_ticks import clean_ticks
from lagscope.operators.merge import merge_timing
from lagscope.operators.timing import STREAM_KEYS, TIMING_CLUSTER, stream_timing
from lagscope.operators.validation import ingest_report, tag_rows
from lagscope.plans.inputs import LEFT_TABLE, RIGHT_TABLE, left_ticks, right_ticks, store_for
from lagscope.sources.store import REPLACE, REWRITE, TableStore
from lagscope.sources.ticks import in_time_range, read_ticks, table_path


def write_hourly_clustered(
    spark: SparkSession,
    data_dir: str,
    config: AnalysisConfig = DEFAULT_CONFIG,
    store: TableStore | None = None,
    mode: str = REPLACE,
) -> DataFrame:
    """Store the right-venue timing table by event hour, sorted by stream and regime.

    Writes into a new folder unless a store is given, and returns the table
    as read back from the folder.  mode 'append' adds rows, 'replace'
    overwrites only the hours written.
    """
    timing = stream_timing(right_ticks(spark, data_dir), config)
    return store_for(spark, store, "write_hourly_clustered").save(
        timing, "right_stream_timing", TIMING_CLUSTER, mode=mode, by_range=True
    )


def clean_tick_store(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Store every message of both venues once, by event hour, sorted by stream.

    Another run with the same store takes the place of the whole table, so an
    hour whose messages turn out to be copies does not stay.
    """
    ticks = left_ticks(spark, data_dir).unionByName(right_ticks(spark, data_dir))
    store = store_for(spark, store, "clean-ticks")
    return store.save(clean_ticks(ticks), "clean_ticks", STREAM_KEYS, mode=REWRITE, by_range=True)


def tick_ingest_validation(
    spark: SparkSession,
    data_dir: str,
    config: AnalysisConfig = DEFAULT_CONFIG,
    store: TableStore | None = None,
) -> DataFrame:
    """Validate both raw tables, store quarantined rows, report per table.

    Each table is read with the declared tick schema (a file whose columns
    do not match is rejected with SchemaMismatchError).  Rows without event
    time, exchange, symbol, metric or reception time, or from the other
    venue, are quarantined with their reason into table quarantined_ticks.
    """
    store = store_for(spark, store, "tick_ingest_validation")
    tagged = tag_rows(
        read_ticks(spark, table_path(data_dir, LEFT_TABLE)), LEFT_TABLE, config.left_venue
    ).unionByName(tag_rows(read_ticks(spark, table_path(data_dir, RIGHT_TABLE)), RIGHT_TABLE, config.right_venue))
    quarantined = tagged.where(F.col("quarantine_reason").isNotNull())
    quarantined.write.mode("overwrite").partitionBy("source_table").parquet(store.path("quarantined_ticks"))
    return ingest_report(tagged, [LEFT_TABLE, RIGHT_TABLE], config)


# Slice-by-slice pairing.

SLICE_COLUMN = "pair_chunk"
SLICE_LOG = "pairs_by_reception_slices"
PAIRS_TABLE = "pairs_by_reception"


def _slice_pairs(
    left: DataFrame, right: DataFrame, start_us: int, end_us: int, config: AnalysisConfig
) -> DataFrame:
    """Reception-clock pairs of the left rows in [start, end), as a full run gives them.

    Right rows are read from one chunk before the slice, all a left row
    near the slice start can reach.
    """
    lefts = pairing_rows(left, config).where(in_time_range(start_us, end_us))
    rights = pairing_rows(right, config).where(in_time_range(max(config.start_us, start_us - config.chunk_us), end_us))
    return asof_pairs(lefts, rights, RECEPTION, config).withColumn(
        SLICE_COLUMN, chunk_of(config).cast("int")
    )


def chunk_count(config: AnalysisConfig) -> int:
    """Chunks of the pairing range; the last one may be shorter."""
    return -(-(config.pairing_end_us - config.start_us) // config.chunk_us)


def _check_slice(start_us: int, end_us: int, config: AnalysisConfig) -> None:
    for edge in (start_us, end_us):
        if (edge - config.start_us) % config.chunk_us and edge != config.pairing_end_us:
            raise ValueError("slice edges must be whole chunks after the pairing start")
    if not config.start_us <= start_us < end_us <= config.pairing_end_us:
        raise ValueError("slice must lie inside the pairing range")


def store_pairs_slice(
    store: TableStore,
    left: DataFrame,
    right: DataFrame,
    start_us: int,
    end_us: int,
    config: AnalysisConfig = DEFAULT_CONFIG,
) -> None:
    """Compute one slice of the reception pairs and replace it in the stored table.

    The table is partitioned by hour and pairing chunk, so replacing a
    slice leaves every other chunk as it was.  Each chunk also gets a marker
    row without a symbol: a write replaces only partitions that receive rows,
    and a chunk that has no pairs any more must lose its old ones.  The
    replacement commits as one job: a failed write leaves the slice's earlier
    rows, never a part.
    """
    _check_slice(start_us, end_us, config)
    rows = _slice_pairs(left, right, start_us, end_us, config)
    first, last = ((us - config.start_us) // config.chunk_us for us in (start_us, end_us - 1))
    chunk = F.col("id").cast("int")
    markers = store.spark.range(first, last + 1).select(
        F.timestamp_micros(F.lit(config.start_us) + F.col("id") * config.chunk_us).alias("event_time"),
        chunk.alias(SLICE_COLUMN),
    )
    rows = rows.unionByName(markers, allowMissingColumns=True)
    store.save(rows, PAIRS_TABLE, PAIR_CLUSTER, mode=REPLACE, sub_partitions=[SLICE_COLUMN])


def load_pairs(store: TableStore) -> DataFrame:
    schema = T.StructType(pair_schema(RECEPTION).fields + [T.StructField(SLICE_COLUMN, T.IntegerType())])
    return store.load(PAIRS_TABLE, schema, [SLICE_COLUMN]).drop(SLICE_COLUMN).where("left_symbol IS NOT NULL")


def backfill_pairs_slice(
    spark: SparkSession,
    data_dir: str,
    config: AnalysisConfig = DEFAULT_CONFIG,
    store: TableStore | None = None,
    start_us: int | None = None,
    end_us: int | None = None,
) -> DataFrame:
    """Recompute and store one slice of the reception pairs; return its rows.

    The slice [start, end) defaults to the first chunk of the pairing range.
    """
    start_us = config.start_us if start_us is None else start_us
    end_us = start_us + config.chunk_us if end_us is None else end_us
    store = store_for(spark, store, "backfill_pairs_slice")
    store_pairs_slice(store, left_ticks(spark, data_dir), right_ticks(spark, data_dir), start_us, end_us, config)
    return load_pairs(store).where(in_time_range(start_us, end_us))


def _recorded_slices(store: TableStore) -> set[int]:
    """Chunks whose slice is recorded as stored (a few hundred numbers at most)."""
    try:
        log = store.spark.read.parquet(store.path(SLICE_LOG))
    except AnalysisException:
        return set()
    return {int(r[0]) for r in log.select(SLICE_COLUMN).distinct().collect()}


def resume_pairing(
    spark: SparkSession,
    data_dir: str,
    config: AnalysisConfig = DEFAULT_CONFIG,
    store: TableStore | None = None,
    max_slices: int | None = None,
    parallel: int = 4,
) -> DataFrame:
    """Store the reception pairs chunk by chunk, skipping chunks already recorded.

    Each chunk is replaced in the stored table and then appended to the
    slice log.  A run stopped at any point (max_slices stops it on purpose)
    restarts with the unrecorded chunks; a chunk whose write was interrupted
    is unrecorded and is written again, replacing any rows it left, so every
    pair is stored once.  Up to `parallel` chunks are written by concurrent
    jobs: they replace disjoint partitions and each job stages its own
    files.  Returns the stored pairs.
    """
    store = store_for(spark, store, "resume_pairing")
    left, right = left_ticks(spark, data_dir), right_ticks(spark, data_dir)
    done = _recorded_slices(store)
    n_chunks = chunk_count(config)
    pending = [chunk for chunk in range(n_chunks) if chunk not in done]
    if max_slices is not None:
        pending = pending[:max_slices]

    def write(chunk: int) -> None:
        start = config.start_us + chunk * config.chunk_us
        end = min(start + config.chunk_us, config.pairing_end_us)
        store_pairs_slice(store, left, right, start, end, config)
        # One folder per recorded chunk: concurrent jobs never share an output folder.
        spark.createDataFrame([(start,)], "start_micro long").write.mode("overwrite").parquet(
            f"{store.path(SLICE_LOG)}/{SLICE_COLUMN}={chunk}"
        )

    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        for future in [pool.submit(write, chunk) for chunk in pending]:
            future.result()
    return load_pairs(store)


def resume_pairing_after_stop(
    spark: SparkSession, data_dir: str, config: AnalysisConfig = DEFAULT_CONFIG, store: TableStore | None = None
) -> DataFrame:
    """Run the chunked reception pairing slice by slice, restartably; return the stored pairs."""
    return resume_pairing(spark, data_dir, config, store)


def merge_late_ticks(
    spark: SparkSession,
    store: TableStore,
    name: str,
    ticks: DataFrame,
    config: AnalysisConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Upsert the current ticks into stored timing table `name`, touching only changed stream-minutes."""
    return merge_timing(store, name, ticks, config).drop("minute_of_hour")
