"""Analysis parameters shared by every job.

All clocks are integer microseconds since the epoch (UTC).  Defaults describe
the studied hour of the live experiment: 2026-03-03 14:00 to 15:00 UTC, with
the calm regime before 14:30 and the high regime after it, mid-price pairing
from 14:00 to 14:55 in 30 s chunks, and a freshness factor of 10.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import datetime, timezone

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE

# Venue labels as stored in the exchange column of each raw table.
LEFT_VENUE = "EXCHANGE_BINANCE"
RIGHT_VENUE = "EXCHANGE_KUCOIN"

# Regime labels, before and after the regime split.
CALM = "calm"
HIGH = "high"

# Transition statuses, in order of precedence.
FIRST_AFTER_RESUME = "first_after_resume"
BUCKET_START = "bucket_start"
SEQUENCE_GAP = "sequence_gap"
VALID = "valid"

# Run direction labels for run_sign -1 and +1.
COMPRESSION = "compression"
STRETCHING = "stretching"

MID_PRICE = "mid_price"


def to_micros(text: str) -> int:
    """Microseconds since the epoch of a 'YYYY-MM-DD HH:MM:SS' UTC literal."""
    dt = datetime.strptime(text, "%Y-%m-%d %H:%M:%S").replace(tzinfo=timezone.utc)
    return int(dt.timestamp()) * MICROS_PER_SECOND


@dataclass(frozen=True)
class AnalysisConfig:
    """Time ranges, regime split and thresholds of one analysis.

    start_us/end_us bound the timing hour, pairing_end_us ends the pairing
    range, regime_split_us separates calm from high, chunk_us is the pairing
    chunk, regime_seconds the fixed length used for message rates.
    """

    start_us: int = to_micros("2026-03-03 14:00:00")
    end_us: int = to_micros("2026-03-03 15:00:00")
    regime_split_us: int = to_micros("2026-03-03 14:30:00")
    pairing_end_us: int = to_micros("2026-03-03 14:55:00")
    chunk_us: int = 30 * MICROS_PER_SECOND
    bucket_us: int = MICROS_PER_MINUTE
    regime_seconds: int = 1800
    persistent_min_length: int = 3
    freshness_factor: int = 10
    stall_threshold_us: int = 100_000
    # Ordered window partitions (a stream-minute, or a market-chunk when
    # pairing) with more rows than this are cut into slices of about this many,
    # so a busy stream is spread over many tasks; state that crosses a slice
    # edge is carried by a summary of one row per slice.
    # None disables slicing.
    slice_target_rows: int | None = 1_000_000
    # False: quantiles over streams and markets are approximate (rank error
    # 0.01%), which saves passes over very large groups.
    exact_quantiles: bool = True
    left_venue: str = LEFT_VENUE
    right_venue: str = RIGHT_VENUE

    def with_range(self, start_us: int, end_us: int) -> "AnalysisConfig":
        return replace(self, start_us=start_us, end_us=end_us)


DEFAULT_CONFIG = AnalysisConfig()
