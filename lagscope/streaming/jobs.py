"""Live jobs over tick files arriving in a folder.

Each job reads one or both venues' tick folders as file streams (new files
are new micro-batches), keeps its output table equal to the batch job over
every row read so far, and stops when the available files are read
(trigger availableNow).  Rerunning with the same checkpoint folder reads
only files not yet processed, so a stopped run neither loses nor repeats
output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lagscope.config import DEFAULT_CONFIG, MID_PRICE, AnalysisConfig
from lagscope.functions.columns import clamped_lag, minute_bucket, strip_dashes
from lagscope.operators import silences
from lagscope.operators.asof import PAIR_CLUSTER, RECEPTION, asof_pairs, chunk_of, pair_schema
from lagscope.operators.episodes import EPISODE_CLUSTER, EPISODE_SCHEMA, collapse_runs, episode_messages
from lagscope.operators.timing import STREAM_KEYS, TIMING_CLUSTER, TIMING_SCHEMA, classify_transitions, timing_input
from lagscope.sources.store import TableStore
from lagscope.sources.ticks import TICK_SCHEMA, in_time_range
from lagscope.streaming.maintained import (
    MINUTE_OF_HOUR,
    MaintainedTable,
    SeenRows,
    maintain,
    minute_of_hour,
)

SOURCE = "source_table"
SIDE = "side"
PAIR_CHUNK = "pair_chunk"


def tick_stream(spark: SparkSession, folder: str, files_per_batch: int = 1, tag: tuple[str, str] | None = None):
    """A stream of tick rows from the Parquet files of a folder, oldest files first."""
    stream = (
        spark.readStream.schema(TICK_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(folder)
    )
    return stream.withColumn(tag[0], F.lit(tag[1])) if tag else stream


def _with_partition(schema: T.StructType, name: str) -> T.StructType:
    return T.StructType(list(schema.fields) + [T.StructField(name, T.IntegerType())])


def _run(stream: DataFrame, fn, checkpoint: str) -> None:
    query = (
        stream.writeStream.foreachBatch(fn)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def _minutes(rows: DataFrame) -> DataFrame:
    return rows.select(minute_bucket("event_time").alias("event_time")).withColumn(MINUTE_OF_HOUR, minute_of_hour())


def _in_minute_partitions(df: DataFrame) -> DataFrame:
    return df.withColumn(MINUTE_OF_HOUR, minute_of_hour())


def _maintain_minutes(seen: SeenRows, config: AnalysisConfig, job, output: MaintainedTable):
    """Keep `output`, partitioned by minute, equal to `job` over the seen timing input."""
    return maintain(
        seen,
        lambda batch: timing_input(batch, config),
        _minutes,
        lambda touched: touched.select("event_time"),
        lambda source, touched: _in_minute_partitions(job(source)),
        output,
    )


def live_stream_timing(
    spark: SparkSession,
    right_folder: str,
    store: TableStore,
    checkpoint: str,
    config: AnalysisConfig = DEFAULT_CONFIG,
    files_per_batch: int = 1,
) -> DataFrame:
    """Right-venue timing kept current as tick files arrive, late rows included."""
    seen = SeenRows(store, "seen_right_ticks", TICK_SCHEMA)
    output = MaintainedTable(
        store, "right_stream_timing", _with_partition(TIMING_SCHEMA, MINUTE_OF_HOUR), MINUTE_OF_HOUR, TIMING_CLUSTER
    )
    fn = _maintain_minutes(seen, config, lambda source: classify_transitions(source, config), output)
    _run(tick_stream(spark, right_folder, files_per_batch), fn, checkpoint)
    return output.load().drop(MINUTE_OF_HOUR)


def live_episodes(
    spark: SparkSession,
    right_folder: str,
    store: TableStore,
    checkpoint: str,
    config: AnalysisConfig = DEFAULT_CONFIG,
    files_per_batch: int = 1,
) -> DataFrame:
    """Right-venue lag runs, replaced per stream-minute as late rows change them."""
    seen = SeenRows(store, "seen_right_ticks", TICK_SCHEMA)
    output = MaintainedTable(
        store, "lag_episodes", _with_partition(EPISODE_SCHEMA, MINUTE_OF_HOUR), MINUTE_OF_HOUR, EPISODE_CLUSTER
    )

    def runs(source: DataFrame) -> DataFrame:
        return collapse_runs(episode_messages(classify_transitions(source, config), config))

    fn = _maintain_minutes(seen, config, runs, output)
    _run(tick_stream(spark, right_folder, files_per_batch), fn, checkpoint)
    return output.load().drop(MINUTE_OF_HOUR)


ALERT_STATUSES = ["sequence_gap", "first_after_resume"]


def live_gap_alerts(
    spark: SparkSession,
    left_folder: str,
    right_folder: str,
    store: TableStore,
    checkpoint: str,
    config: AnalysisConfig = DEFAULT_CONFIG,
    files_per_batch: int = 1,
) -> DataFrame:
    """Sequence-gap and reconnect alerts on both venues; late rows retract stale alerts.

    A minute's alerts are recomputed whenever it gains rows, so an
    alert that a late row turns into a valid transition disappears.
    """
    schema = T.StructType(list(TICK_SCHEMA.fields) + [T.StructField(SOURCE, T.StringType())])
    seen = SeenRows(store, "seen_ticks", schema)
    alert_schema = T.StructType(
        list(TIMING_SCHEMA.fields) + [T.StructField(SOURCE, T.StringType()), T.StructField(MINUTE_OF_HOUR, T.IntegerType())]
    )
    output = MaintainedTable(store, "gap_alerts", alert_schema, MINUTE_OF_HOUR, TIMING_CLUSTER)

    def alerts(rows: DataFrame) -> DataFrame:
        parts = []
        for name in ("binance_ticks", "kucoin_ticks"):
            timing = classify_transitions(rows.where(F.col(SOURCE) == name).drop(SOURCE), config)
            parts.append(timing.withColumn(SOURCE, F.lit(name)))
        return parts[0].unionByName(parts[1]).where(F.col("d_status").isin(ALERT_STATUSES))

    fn = _maintain_minutes(seen, config, alerts, output)
    stream = tick_stream(spark, left_folder, files_per_batch, (SOURCE, "binance_ticks")).unionByName(
        tick_stream(spark, right_folder, files_per_batch, (SOURCE, "kucoin_ticks"))
    )
    _run(stream, fn, checkpoint)
    return output.load().drop(MINUTE_OF_HOUR, SOURCE)


MINUTE_LAG_SCHEMA = T.StructType(
    [
        T.StructField("exchange", T.StringType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("metric", T.StringType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("messages", T.LongType()),
        T.StructField("mean_lag_micro", T.DoubleType()),
        T.StructField("max_lag_micro", T.LongType()),
        T.StructField(MINUTE_OF_HOUR, T.IntegerType()),
    ]
)


def live_minute_lag(
    spark: SparkSession,
    left_folder: str,
    right_folder: str,
    store: TableStore,
    checkpoint: str,
    config: AnalysisConfig = DEFAULT_CONFIG,
    files_per_batch: int = 1,
) -> DataFrame:
    """Per stream and minute on both venues: message count, mean and maximum lag.

    Minutes that gain rows are counted again from the seen rows, so late rows
    are never dropped.
    """
    seen = SeenRows(store, "seen_ticks", TICK_SCHEMA)
    output = MaintainedTable(store, "minute_lag", MINUTE_LAG_SCHEMA, MINUTE_OF_HOUR, STREAM_KEYS)

    def counts(rows: DataFrame) -> DataFrame:
        lags = rows.withColumn("lag_micro", clamped_lag("reception_time_micro", "extraction_time_micro"))
        return lags.groupBy(*STREAM_KEYS, minute_bucket("event_time").alias("event_time")).agg(
            F.count(F.lit(1)).alias("messages"),
            F.avg("lag_micro").alias("mean_lag_micro"),
            F.max("lag_micro").alias("max_lag_micro"),
        )

    stream = tick_stream(spark, left_folder, files_per_batch).unionByName(
        tick_stream(spark, right_folder, files_per_batch)
    )
    _run(stream, _maintain_minutes(seen, config, counts, output), checkpoint)
    return output.load().drop(MINUTE_OF_HOUR).withColumnRenamed("event_time", "minute").select(
        *STREAM_KEYS, "minute", "messages", "mean_lag_micro", "max_lag_micro"
    )


def live_pairs(
    spark: SparkSession,
    left_folder: str,
    right_folder: str,
    store: TableStore,
    checkpoint: str,
    config: AnalysisConfig = DEFAULT_CONFIG,
    files_per_batch: int = 1,
) -> DataFrame:
    """Reception-clock pairs kept current as tick files of both venues arrive.

    A left row touches its chunk; a right row touches its own chunk and the
    next, whose left rows can reach it.  Touched chunks are paired again from
    the seen rows of the chunk and the one before.
    """
    schema = T.StructType(list(TICK_SCHEMA.fields) + [T.StructField(SIDE, T.StringType())])
    seen = SeenRows(store, "seen_mid_prices", schema)
    out_schema = _with_partition(pair_schema(RECEPTION), PAIR_CHUNK)
    output = MaintainedTable(store, "pairs_by_reception", out_schema, PAIR_CHUNK, PAIR_CLUSTER)
    last_chunk = (config.pairing_end_us - 1 - config.start_us) // config.chunk_us

    def keep(batch: DataFrame) -> DataFrame:
        return batch.where(F.col("metric") == MID_PRICE).where(in_time_range(config.start_us, config.pairing_end_us))

    def chunk_start(chunk: F.Column) -> F.Column:
        return F.timestamp_micros(F.lit(config.start_us) + chunk.cast("long") * F.lit(config.chunk_us))

    def touched_by(rows: DataFrame) -> DataFrame:
        chunk = chunk_of(config).cast("int")
        reach = F.when(F.col(SIDE) == "right", F.array(chunk, chunk + 1)).otherwise(F.array(chunk))
        return (
            rows.select(F.explode(reach).alias(PAIR_CHUNK))
            .where(F.col(PAIR_CHUNK) <= last_chunk)
            .select(chunk_start(F.col(PAIR_CHUNK)).alias("event_time"), PAIR_CHUNK)
        )

    def minutes_of(touched: DataFrame) -> DataFrame:
        # Every minute from the start of the chunk before to the end of this one.
        start = F.unix_micros("event_time")
        first = minute_bucket(F.timestamp_micros(start - config.chunk_us))
        last = minute_bucket(F.timestamp_micros(start + config.chunk_us - 1))
        return touched.select(F.explode(F.sequence(first, last, F.expr("INTERVAL 1 MINUTE"))).alias("event_time"))

    def recompute(source: DataFrame, touched: DataFrame) -> DataFrame:
        chunks = [r[0] for r in touched.select(PAIR_CHUNK).collect()]
        before = [c - 1 for c in chunks]
        numbered = source.withColumn(PAIR_CHUNK, chunk_of(config).cast("int"))
        lefts = numbered.where(F.col(SIDE) == "left").where(F.col(PAIR_CHUNK).isin(chunks))
        rights = numbered.where(F.col(SIDE) == "right").where(F.col(PAIR_CHUNK).isin(chunks + before))
        paired = asof_pairs(lefts.drop(SIDE, PAIR_CHUNK), rights.drop(SIDE, PAIR_CHUNK), RECEPTION, config)
        return paired.withColumn(PAIR_CHUNK, chunk_of(config).cast("int"))

    fn = maintain(seen, keep, touched_by, minutes_of, recompute, output)
    stream = tick_stream(spark, left_folder, files_per_batch, (SIDE, "left")).unionByName(
        tick_stream(spark, right_folder, files_per_batch, (SIDE, "right"))
    )
    _run(stream, fn, checkpoint)
    return output.load().drop(PAIR_CHUNK)


RECEPTION_SCHEMA = T.StructType([f for f in TICK_SCHEMA.fields if f.name in ("event_time", *STREAM_KEYS)])
ALERT_TABLE = "silence_alerts"


def live_silence_alerts(
    spark: SparkSession,
    right_folder: str,
    cadence: DataFrame,
    store: TableStore,
    checkpoint: str,
    config: AnalysisConfig = DEFAULT_CONFIG,
    files_per_batch: int = 1,
) -> DataFrame:
    """Streams silent far longer than their usual gap, also while the silence lasts.

    Each batch stores the alerts as they stand at the latest reception seen, in
    partition batch_id of ALERT_TABLE.  A late message splits the silence that it
    falls into, so the next batch no longer lists a disproved alert.  The result
    is the state at the end of the hour.
    """
    limits = silences.silence_limits(cadence, config)
    seen = SeenRows(store, "seen_receptions", RECEPTION_SCHEMA)
    gaps_schema = _with_partition(silences.GAP_SCHEMA, MINUTE_OF_HOUR)
    gaps = MaintainedTable(store, "silences_by_minute", gaps_schema, MINUTE_OF_HOUR, STREAM_KEYS)

    def receptions(batch: DataFrame) -> DataFrame:
        rows = batch.where(in_time_range(config.start_us, config.end_us))
        return rows.select(*STREAM_KEYS, F.timestamp_micros("reception_time_micro").alias("event_time")).distinct()

    update = maintain(
        seen,
        receptions,
        _minutes,
        lambda touched: touched.select("event_time"),
        lambda rows, touched: _in_minute_partitions(silences.silences_by_minute(rows, limits, config)),
        gaps,
    )

    def run(batch: DataFrame, batch_id: int) -> None:
        update(batch, batch_id)
        if batch.where(in_time_range(config.start_us, config.end_us)).isEmpty():
            return
        current = gaps.load()
        latest = current.agg(F.max("end_micro")).first()[0]
        alerts = silences.silence_alerts(current, limits, min(latest, config.end_us))
        alerts.write.mode("overwrite").parquet(f"{store.path(ALERT_TABLE)}/batch_id={batch_id}")

    _run(tick_stream(spark, right_folder, files_per_batch), run, checkpoint)
    return silences.silence_alerts(gaps.load(), limits, config.end_us)
