"""Every message once, as it was first received."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lagscope.operators.timing import STREAM_KEYS
from lagscope.sources.ticks import TICK_SCHEMA

_DELIVERY = ["event_time", "reception_time_micro", "extraction_time_micro", "is_first_update_after_resume"]


def clean_ticks(ticks: DataFrame) -> DataFrame:
    """One row per message, the copy received first, with the number of its copies.

    Copies share stream, sequence and value.  Without a sequence nothing
    identifies a message, so only rows equal in every column are copies then.
    Copies are combined before the shuffle: a message repeated very often
    does not load one task.
    """
    resume = F.col("is_first_update_after_resume")
    extraction = F.col("extraction_time_micro")
    unnumbered = F.when(F.col("sequence").isNull(), F.struct(*_DELIVERY)).alias("_delivery")
    # NULLs sort first in a struct, so a flag puts them last.
    earliest = F.struct(
        "reception_time_micro", extraction.isNull(), extraction, "event_time", resume.isNull(), -resume
    )
    messages = ticks.groupBy(*STREAM_KEYS, "sequence", "value", unnumbered).agg(
        F.min_by(F.struct(*_DELIVERY), earliest).alias("_first"), F.count(F.lit(1)).alias("copies")
    )
    return messages.select(*STREAM_KEYS, "sequence", "value", "_first.*", "copies").select(
        *TICK_SCHEMA.fieldNames(), "copies"
    )
