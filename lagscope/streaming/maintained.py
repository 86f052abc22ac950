"""Tables kept equal to a batch job over every tick seen so far.

Timing state resets every stream-minute and pairing reaches back one
chunk, so a late tick only changes the minutes (or pairing chunks) near it.
Each micro-batch:

1. stores its rows in a table of seen rows, partitioned by event hour,
   minute of the hour and batch id; the batch's own partition is
   overwritten, so a batch replayed after a failure is stored once;
2. finds the output partitions (minutes or chunks) that the batch touches;
3. recomputes those partitions whole from the seen rows with the batch
   operator, and overwrites them.

The seen rows are the only state.  Nothing is read from the output table, so
a job stopped while writing it loses nothing: the replayed batch touches the
same partitions and writes them again.  The stream's checkpoint records which
batches are done.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lagscope.config import MICROS_PER_MINUTE
from lagscope.sources.store import REPLACE, TableStore

MINUTE_OF_HOUR = "minute_of_hour"
BATCH_ID = "batch_id"
MARKER = "partition_marker"


def minute_of_hour(time_col: str = "event_time") -> F.Column:
    return (F.pmod(F.unix_micros(time_col), F.lit(3_600_000_000)) / F.lit(60_000_000)).cast("int")


@dataclass
class SeenRows:
    """Rows of the stream stored so far, one partition per hour, minute and batch."""

    store: TableStore
    name: str
    schema: T.StructType

    @property
    def stored_schema(self) -> T.StructType:
        extra = [T.StructField(MINUTE_OF_HOUR, T.IntegerType()), T.StructField(BATCH_ID, T.LongType())]
        return T.StructType([*self.schema.fields, *extra])

    def add(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Store a batch and return its rows as stored."""
        rows = batch.select(*self.schema.fieldNames())
        rows = rows.withColumn(MINUTE_OF_HOUR, minute_of_hour()).withColumn(BATCH_ID, F.lit(batch_id).cast("long"))
        self.store.save(rows, self.name, [], mode=REPLACE, sub_partitions=[MINUTE_OF_HOUR, BATCH_ID])
        stored = self.store.load(self.name, self.stored_schema, [MINUTE_OF_HOUR, BATCH_ID])
        return stored.where(F.col(BATCH_ID) == batch_id).drop(MINUTE_OF_HOUR, BATCH_ID)

    def in_minutes(self, minutes: DataFrame) -> DataFrame:
        """Seen rows of the given minutes (a frame of minute-start timestamps).

        Only the folders of those hours and minutes are opened.
        """
        starts = [r[0] for r in minutes.select(F.unix_micros("event_time")).distinct().collect()]
        seen = self.store.load(
            self.name,
            self.stored_schema,
            [MINUTE_OF_HOUR, BATCH_ID],
            min(starts),
            max(starts) + MICROS_PER_MINUTE,
        )
        numbers = sorted({start // MICROS_PER_MINUTE % 60 for start in starts})
        return seen.where(F.col(MINUTE_OF_HOUR).isin(numbers)).drop(MINUTE_OF_HOUR, BATCH_ID)


@dataclass
class MaintainedTable:
    """An output table whose partitions are replaced as their input changes.

    sub_partition (a column of the rows) partitions each event hour further,
    so that a change rewrites few files.
    """

    store: TableStore
    name: str
    schema: T.StructType
    sub_partition: str
    cluster_by: Sequence[str]

    @property
    def stored_schema(self) -> T.StructType:
        return T.StructType(list(self.schema.fields) + [T.StructField(MARKER, T.BooleanType())])

    def load(self) -> DataFrame:
        """The table's rows, without the partition markers."""
        rows = self.store.load(self.name, self.stored_schema, [self.sub_partition])
        return rows.where(~F.col(MARKER)).drop(MARKER)

    def replace(self, rows: DataFrame, touched: DataFrame) -> None:
        """Overwrite the partitions in `touched` (event_time, sub_partition) with `rows`.

        Each gets a marker row, so that a partition whose rows all disappear
        (alerts that a late row cleared) is overwritten too.
        """
        nulls = [
            F.lit(None).cast(f.dataType).alias(f.name)
            for f in self.schema.fields
            if f.name not in ("event_time", self.sub_partition)
        ]
        markers = touched.select(*nulls, "event_time", self.sub_partition).withColumn(MARKER, F.lit(True))
        content = rows.select(*self.schema.fieldNames()).withColumn(MARKER, F.lit(False)).unionByName(markers)
        self.store.save(content, self.name, self.cluster_by, mode=REPLACE, sub_partitions=[self.sub_partition])


def maintain(
    seen: SeenRows,
    keep: Callable[[DataFrame], DataFrame],
    touched_by: Callable[[DataFrame], DataFrame],
    minutes_of: Callable[[DataFrame], DataFrame],
    recompute: Callable[[DataFrame, DataFrame], DataFrame],
    output: MaintainedTable,
) -> Callable[[DataFrame, int], None]:
    """The foreachBatch function that keeps `output` equal to the batch job.

    keep filters the rows the job reads; touched_by gives the output
    partitions a batch changes (event_time of their start, sub_partition);
    minutes_of gives the minutes of seen rows that recomputing them reads;
    recompute maps (seen rows, touched partitions) to all their output rows.
    """

    def run(batch: DataFrame, batch_id: int) -> None:
        rows = seen.add(keep(batch), batch_id)
        # A few rows per minute of data, read several times below.
        found = touched_by(rows).distinct()
        touched = batch.sparkSession.createDataFrame(found.collect(), found.schema)
        if touched.isEmpty():
            return
        output.replace(recompute(seen.in_minutes(minutes_of(touched)), touched), touched)

    return run
