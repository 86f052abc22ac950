"""Per-message timing of one venue's streams.

For each stored message of the analysis hour that has an extraction time:
its regime, its processing lag max(extraction - reception, 0), the status of
the transition from its predecessor (the previous message of the same stream
and event minute, ordered by reception, extraction, then sequence) and the
change of the raw lag across that transition.

Rows without an extraction time are removed before predecessors are found,
so the message after one shows a sequence gap.  The raw-lag change uses the
unclamped clocks: it is not the difference of consecutive clamped lags.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lagscope.config import DEFAULT_CONFIG, VALID, AnalysisConfig
from lagscope.functions.columns import (
    clamped_lag,
    floor_micros,
    label_regime,
    micros_of,
    transition_status,
)
from lagscope.operators.sliced import plan_slices, previous_row
from lagscope.sources.ticks import in_time_range

STREAM_KEYS = ["exchange", "symbol", "metric"]
# Window order of a stream-minute: reception, extraction, sequence (NULL
# first), as the analysis defines it.  Rows tied on those three are ordered
# further by event time and resume flag so that results never depend on the
# physical order of the input.  Rows still tied differ in their value only,
# which timing does not use.
TIMING_ORDER = ["reception_time_micro", "extraction_time_micro", "sequence"]
TIE_BREAK = ["event_time", "is_first_update_after_resume"]
TIMING_CLUSTER = ["exchange", "symbol", "metric", "regime"]

TIMING_SCHEMA = T.StructType(
    [
        T.StructField("exchange", T.StringType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("metric", T.StringType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("reception_time_micro", T.LongType()),
        T.StructField("extraction_time_micro", T.LongType()),
        T.StructField("sequence", T.LongType()),
        T.StructField("is_first_update_after_resume", T.LongType()),
        T.StructField("regime", T.StringType()),
        T.StructField("lag_micro", T.LongType()),
        T.StructField("d_status", T.StringType()),
        T.StructField("d_micro", T.LongType()),
    ]
)
TIMING_COLUMNS = [f.name for f in TIMING_SCHEMA.fields]

# Hidden key of the stream-minute a row belongs to, in epoch microseconds.
MINUTE_US = "_minute_us"


def with_minute(df: DataFrame, config: AnalysisConfig = DEFAULT_CONFIG) -> DataFrame:
    return df.withColumn(MINUTE_US, floor_micros(micros_of("event_time"), config.bucket_us))


def timing_input(ticks: DataFrame, config: AnalysisConfig = DEFAULT_CONFIG) -> DataFrame:
    """Rows that take part in timing: the analysis hour, extraction known."""
    return ticks.where(in_time_range(config.start_us, config.end_us)).where(
        F.col("extraction_time_micro").isNotNull()
    )


def classify_transitions(
    rows: DataFrame, config: AnalysisConfig = DEFAULT_CONFIG, keep_gaps: bool = False, keep_minute: bool = False
) -> DataFrame:
    """Timing columns for rows already restricted to the timing input.

    With keep_gaps, the reception and extraction gaps to the predecessor
    (prev_reception_gap, prev_extraction_gap; NULL without predecessor) and
    the predecessor's sequence (prev_sequence) are kept as well.  With
    keep_minute, so are the hidden keys by which the rows were shuffled
    (MINUTE_US, and SLICE where stream-minutes were sliced), so that a further
    pass over the stream-minutes needs no shuffle of its own.
    """
    rec = F.col("reception_time_micro")
    ext = F.col("extraction_time_micro")
    seq = F.col("sequence")
    keyed = with_minute(rows, config)
    keyed, slice_col = plan_slices(keyed, STREAM_KEYS + [MINUTE_US], "reception_time_micro", config.slice_target_rows)
    with_prev = previous_row(
        keyed,
        STREAM_KEYS + [MINUTE_US],
        TIMING_ORDER + TIE_BREAK,
        {"rec": rec, "ext": ext, "seq": seq},
        slice_col,
    )
    prev = F.col("_prev")
    status = transition_status("is_first_update_after_resume", seq, prev.isNotNull(), prev["seq"])
    out = (
        with_prev.withColumn("regime", label_regime("event_time", config))
        .withColumn("lag_micro", clamped_lag(rec, ext))
        .withColumn("d_status", status)
        .withColumn(
            "d_micro",
            F.when(F.col("d_status") == VALID, (ext - prev["ext"]) - (rec - prev["rec"])),
        )
    )
    extra = []
    if keep_gaps:
        extra = [
            (rec - prev["rec"]).alias("prev_reception_gap"),
            (ext - prev["ext"]).alias("prev_extraction_gap"),
            prev["seq"].alias("prev_sequence"),
        ]
    if keep_minute:
        extra += [MINUTE_US] + ([slice_col] if slice_col else [])
    return out.select(*TIMING_COLUMNS, *extra)


def stream_timing(
    ticks: DataFrame, config: AnalysisConfig = DEFAULT_CONFIG, keep_gaps: bool = False, keep_minute: bool = False
) -> DataFrame:
    """Timing table of one venue: one row per in-hour message with extraction."""
    return classify_transitions(timing_input(ticks, config), config, keep_gaps, keep_minute)
