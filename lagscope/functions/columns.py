"""Scalar Column expressions.

Every helper returns a built-in Spark expression, so it stays inside
whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lagscope.config import (
    BUCKET_START,
    CALM,
    COMPRESSION,
    DEFAULT_CONFIG,
    FIRST_AFTER_RESUME,
    HIGH,
    SEQUENCE_GAP,
    STRETCHING,
    VALID,
    AnalysisConfig,
)


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ts_literal(micros: int) -> Column:
    """A timestamp literal from epoch microseconds (folded to a constant)."""
    return F.timestamp_micros(F.lit(micros))


def micros_of(ts: str | Column) -> Column:
    """Epoch microseconds of a timestamp column."""
    return F.unix_micros(col(ts))


def floor_micros(micros: str | Column, width: int) -> Column:
    """Largest multiple of `width` not above the value; exact on longs."""
    m = col(micros)
    return m - F.pmod(m, F.lit(width))


def floor_time(ts: str | Column, width_us: int) -> Column:
    """Timestamp floored to a bucket of `width_us` microseconds from the epoch.

    Independent of the session time zone, unlike date_trunc.
    """
    return F.timestamp_micros(floor_micros(micros_of(ts), width_us))


def minute_bucket(ts: str | Column = "event_time") -> Column:
    return floor_time(ts, 60_000_000)


def label_regime(ts: str | Column = "event_time", config: AnalysisConfig = DEFAULT_CONFIG) -> Column:
    """'calm' before the regime split, 'high' from it on."""
    return F.when(col(ts) < ts_literal(config.regime_split_us), F.lit(CALM)).otherwise(F.lit(HIGH))


def strip_dashes(symbol: str | Column) -> Column:
    """Symbol with every '-' removed: the right venue's BASE-QUOTE to BASEQUOTE."""
    return F.replace(col(symbol), F.lit("-"), F.lit(""))


def normalize_symbol(
    symbol: str | Column = "symbol",
    exchange: str | Column = "exchange",
    config: AnalysisConfig = DEFAULT_CONFIG,
) -> Column:
    """Right-venue symbols lose every '-'; other symbols pass unchanged."""
    return F.when(col(exchange) == F.lit(config.right_venue), strip_dashes(symbol)).otherwise(
        col(symbol)
    )


def clamped_lag(reception: str | Column, extraction: str | Column) -> Column:
    """Processing lag max(extraction - reception, 0)."""
    return F.greatest(col(extraction) - col(reception), F.lit(0).cast("long"))


def transition_status(
    resume: str | Column, sequence: str | Column, prev_exists: Column, prev_sequence: str | Column
) -> Column:
    """Status of a message against its predecessor; the first match wins.

    A resume flag of 1 marks the first message after a reconnect; no
    predecessor (or one without a sequence) starts a bucket; any step other
    than +1, repeats and backward steps included, is a gap.  A NULL own
    sequence after a non-null one falls through to 'valid'.
    """
    prev_seq = col(prev_sequence)
    seq = col(sequence)
    return (
        F.when(col(resume) == 1, F.lit(FIRST_AFTER_RESUME))
        .when(~prev_exists | prev_seq.isNull(), F.lit(BUCKET_START))
        .when(seq != prev_seq + 1, F.lit(SEQUENCE_GAP))
        .otherwise(F.lit(VALID))
    )


def sign_of(x: str | Column) -> Column:
    """-1, 0 or +1 as a long; NULL stays NULL."""
    v = col(x)
    return F.when(v < 0, F.lit(-1)).when(v > 0, F.lit(1)).when(v == 0, F.lit(0)).cast("long")


def run_type(run_sign: str | Column) -> Column:
    s = col(run_sign)
    return F.when(s == -1, F.lit(COMPRESSION)).when(s == 1, F.lit(STRETCHING))


def log10_ratio(a: str | Column, b: str | Column) -> Column:
    """log10(a / b), NULL unless the ratio is a positive number."""
    ratio = F.try_divide(col(a), col(b))
    # NaN compares as larger than any number.
    return F.when((ratio > 0) & ~F.isnan(ratio), F.log10(ratio))


def dislocation_bps(a: str | Column, b: str | Column) -> Column:
    """10000 x log10(a / b); base 10 as the original analysis defines it."""
    return F.lit(10000.0) * log10_ratio(a, b)


def mismatch_flag(a: str | Column, b: str | Column, null_when_missing: bool) -> Column:
    """1 when two matched prices differ, else 0.

    With null_when_missing, a missing price gives NULL; otherwise the plain
    inequality applies (callers filter missing prices out first).
    """
    differs = F.when(col(a) != col(b), F.lit(1)).otherwise(F.lit(0)).cast("long")
    if null_when_missing:
        return F.when(col(a).isNull() | col(b).isNull(), F.lit(None).cast("long")).otherwise(differs)
    return differs


def sign_flip_product(gap_re: Column, gap_ext: Column) -> Column:
    """0 if gap_re x gap_ext > 0, else 1 (a NULL or zero gap counts as a flip)."""
    return F.when(gap_re * gap_ext > 0, F.lit(0)).otherwise(F.lit(1)).cast("long")


def sign_flip_ratio(gap_re: Column, gap_ext: Column) -> Column:
    """0 if gap_re / gap_ext > 0 under IEEE division, else 1.

    Written out by cases instead of dividing: a positive gap over a zero gap
    (+inf) keeps the sign, both negative keep it, anything else (a zero or
    NULL numerator, a mixed sign, a NULL or a negative over zero) is a flip.
    """
    keeps = ((gap_re > 0) & (gap_ext >= 0)) | ((gap_re < 0) & (gap_ext < 0))
    return F.when(keeps, F.lit(0)).otherwise(F.lit(1)).cast("long")
