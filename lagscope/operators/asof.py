"""Backward as-of pairing of left-venue mid prices with right-venue ones.

Each left row is paired with the right row of the same market whose clock
is the greatest one not above its own (equal clocks match).  Ties on the
clock go to the highest sequence, then the other clock, then the value, with
NULLs lowest.  The right row travels as one struct, so a matched row whose
price is NULL stays NULL instead of borrowing an older price.

Pairing is bounded by chunks of event time: with c = floor((event_time -
start) / chunk), a left row of chunk c sees right rows of chunks c - 1 and c,
a reach of 30 to 60 s that is not a fixed age limit.  Chunks are cut on
event time even when matching on the extraction clock.  Each right row is
copied into its own chunk and the next (after the shuffle, where chunks are
small enough to share a task), and the two sides are merged into one ordered stream per (market, chunk): a window carries the latest right
row forward, with no inequality join.  Unbounded pairing uses the market
alone as partition.  Both are sliced by clock (see sliced.py), so a busy
market is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lagscope.config import DEFAULT_CONFIG, MID_PRICE, AnalysisConfig
from lagscope.functions.columns import floor_micros, label_regime, micros_of, strip_dashes
from lagscope.operators.sliced import deal, group_sizes, last_non_null, plan_slices
from lagscope.sources.ticks import in_time_range

RECEPTION = "reception"
EXTRACTION = "extraction"
CLOCK_COLUMNS = {RECEPTION: "reception_time_micro", EXTRACTION: "extraction_time_micro"}
PAIR_CLUSTER = ["normalized_symbol", "regime", "metric"]

_SIDE = "_side"
_VIEW = "_view_chunk"
_MATCH = "_match"
_BLOCK = "_block"
# Chunks of a market that one task pairs.  More of them mean fewer copies of
# right rows in the shuffle, and larger tasks.
CHUNKS_A_BLOCK = 4
BLOCK_KEYS = ["normalized_symbol", _BLOCK]


def pair_schema(clock: str) -> T.StructType:
    name = {RECEPTION: "reception", EXTRACTION: "extraction"}[clock]
    return T.StructType(
        [
            T.StructField("event_time", T.TimestampType()),
            T.StructField("normalized_symbol", T.StringType()),
            T.StructField("left_symbol", T.StringType()),
            T.StructField("regime", T.StringType()),
            T.StructField("metric", T.StringType()),
            T.StructField("left_sequence", T.LongType()),
            T.StructField("right_sequence", T.LongType()),
            T.StructField(f"left_{name}_time_micro", T.LongType()),
            T.StructField(f"right_{name}_time_micro", T.LongType()),
            T.StructField("left_value", T.DoubleType()),
            T.StructField("right_value", T.DoubleType()),
        ]
    )


def pairing_rows(ticks: DataFrame, config: AnalysisConfig, end_us: int | None = None) -> DataFrame:
    """Mid-price rows of the pairing range."""
    end = config.pairing_end_us if end_us is None else end_us
    return ticks.where(F.col("metric") == MID_PRICE).where(in_time_range(config.start_us, end))


def chunk_of(config: AnalysisConfig) -> Column:
    t = micros_of("event_time") - F.lit(config.start_us)
    return floor_micros(t, config.chunk_us) / F.lit(config.chunk_us)


def block_of(chunk: Column) -> Column:
    """The block that holds a chunk."""
    return F.floor(chunk / CHUNKS_A_BLOCK)


def _in_views(rows: DataFrame) -> DataFrame:
    """Put right rows into their own chunk and the next, left rows into their own."""
    chunk = F.col(_VIEW)
    return rows.withColumn(
        _VIEW, F.explode(F.when(F.col(_SIDE) == 1, F.array(chunk)).otherwise(F.array(chunk, chunk + 1)))
    )


def _dealt_in_blocks(rows: DataFrame, tasks: int) -> DataFrame:
    """The rows of `_in_views`, shuffled before most of the copies are made.

    Rows are dealt by market and block of chunks, so only right rows of a
    block's last chunk travel twice.
    """
    own, following = block_of(F.col(_VIEW)), block_of(F.col(_VIEW) + 1)
    blocks = F.when(F.col(_SIDE) == 1, F.array(own)).otherwise(F.array_distinct(F.array(own, following)))
    dealt = deal(rows.withColumn(_BLOCK, F.explode(blocks)), BLOCK_KEYS, tasks)
    return _in_views(dealt).where(own.eqNullSafe(F.col(_BLOCK)))


def _both_sides(left: DataFrame, right: DataFrame, config: AnalysisConfig) -> tuple[DataFrame, DataFrame]:
    """The messages of both venues in one table, and the right ones alone.

    The columns are the same for both clocks, so jobs that pair on both share
    one shuffle.
    """
    message = [
        F.col("sequence").alias("_seq"),
        *CLOCK_COLUMNS.values(),
        F.col("value").alias("_value"),
        chunk_of(config).cast("long").alias(_VIEW),
    ]
    lefts = left.select("event_time", F.col("symbol").alias("normalized_symbol"), "metric", *message, F.lit(1).alias(_SIDE))
    rights = right.select(
        F.lit(None).cast("timestamp").alias("event_time"),
        strip_dashes("symbol").alias("normalized_symbol"),
        F.lit(None).cast("string").alias("metric"),
        *message,
        F.lit(0).alias(_SIDE),
    )
    return lefts.unionByName(rights), rights


def _as_match(own: str) -> Column:
    return F.struct(F.col("_seq").alias("seq"), F.col(own).alias("clock"), F.col("_value").alias("value"))


def _with_match(rows: DataFrame, partition: list[str], clock: str, slice_col: str | None, out: str) -> DataFrame:
    """Add struct `out`: the latest right row at or before each row on one clock."""
    own = CLOCK_COLUMNS[clock]
    other = CLOCK_COLUMNS[EXTRACTION if clock == RECEPTION else RECEPTION]
    order = [own, _SIDE, "_seq", other, "_value"]
    candidate = F.when((F.col(_SIDE) == 0) & F.col(own).isNotNull(), _as_match(own))
    carried = last_non_null(rows, partition, order, candidate, slice_col, out)
    return carried.withColumn(out, F.when(F.col(own).isNotNull(), F.col(out)))


def paired_on_both_clocks(left: DataFrame, right: DataFrame, config: AnalysisConfig = DEFAULT_CONFIG) -> DataFrame | None:
    """Every left row with its latest right row on each clock, after one shuffle.

    Columns _re and _ext hold the matches (seq, clock, value).  The rows of a
    market's block of chunks (see block_of) are in one task, under BLOCK_KEYS.
    None when a chunk is too large for one task; the clocks must then be paired
    one by one, as each is sliced by itself.
    """
    both, _ = _both_sides(left, right, config)
    target = config.slice_target_rows
    largest, rows = group_sizes(_in_views(both), ["normalized_symbol", _VIEW])
    if target is not None and largest > target:
        return None
    dealt = _dealt_in_blocks(both, -(-rows // target) if target else 1)
    partition = [*BLOCK_KEYS, _VIEW]
    matched = _with_match(dealt, partition, RECEPTION, None, "_re")
    return _with_match(matched, partition, EXTRACTION, None, "_ext").where(F.col(_SIDE) == 1)


def asof_pairs(
    left: DataFrame,
    right: DataFrame,
    clock: str = RECEPTION,
    config: AnalysisConfig = DEFAULT_CONFIG,
    chunked: bool = True,
    ties: str = "last",
) -> DataFrame:
    """Pair every left row with its latest right row on one clock.

    left and right are raw tick tables already restricted to the rows to
    pair (see pairing_rows).  ties='all' repeats a left row once per right
    row sharing the matched clock, as the original pairing did.
    """
    if ties not in ("last", "all"):
        raise ValueError("ties must be 'last' or 'all'")
    own = CLOCK_COLUMNS[clock]
    name = {RECEPTION: "reception", EXTRACTION: "extraction"}[clock]

    both, rights = _both_sides(left, right, config)
    group = ["normalized_symbol", _VIEW] if chunked else ["normalized_symbol"]
    partition = group
    if chunked:
        by_block = lambda _, keys, tasks: _dealt_in_blocks(both, tasks)
        merged, slice_col = plan_slices(_in_views(both), group, own, config.slice_target_rows, by_block)
        if _BLOCK in merged.columns:
            partition = [*group, _BLOCK]
    else:
        merged, slice_col = plan_slices(both, group, own, config.slice_target_rows)
    paired = _with_match(merged, partition, clock, slice_col, _MATCH).where(F.col(_SIDE) == 1)

    if ties == "all":
        tied = (_in_views(rights) if chunked else rights).select(
            *group, F.col(own).alias("_tie_clock"), _as_match(own).alias("_tie")
        )
        paired = (
            paired.withColumn("_tie_clock", F.col(_MATCH)["clock"])
            .join(tied, on=[*group, "_tie_clock"], how="left")
            .withColumn(_MATCH, F.coalesce(F.col("_tie"), F.col(_MATCH)))
        )

    return paired.select(
        "event_time",
        "normalized_symbol",
        F.col("normalized_symbol").alias("left_symbol"),
        label_regime("event_time", config).alias("regime"),
        "metric",
        F.col("_seq").alias("left_sequence"),
        F.col(_MATCH)["seq"].alias("right_sequence"),
        F.col(own).alias(f"left_{name}_time_micro"),
        F.col(_MATCH)["clock"].alias(f"right_{name}_time_micro"),
        F.col("_value").alias("left_value"),
        F.col(_MATCH)["value"].alias("right_value"),
    )


def pairs(
    left_ticks: DataFrame,
    right_ticks: DataFrame,
    clock: str = RECEPTION,
    config: AnalysisConfig = DEFAULT_CONFIG,
    chunked: bool = True,
    ties: str = "last",
) -> DataFrame:
    """Pairs over the configured pairing range from raw tick tables."""
    return asof_pairs(
        pairing_rows(left_ticks, config),
        pairing_rows(right_ticks, config),
        clock,
        config,
        chunked,
        ties,
    )
