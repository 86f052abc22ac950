"""Intervals for rates whose events come in bursts, by resampling whole minutes."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lagscope.config import MICROS_PER_MINUTE
from lagscope.functions.columns import floor_time

DRAWS = 4000
# Beyond this weight the Poisson distribution of mean 1 has less than one part in 10^10.
MOST_WEIGHT = 12


def poisson_weight(*key: Column | str) -> Column:
    """A Poisson number of mean 1 that depends on nothing but `key`."""
    uniform = F.pmod(F.xxhash64(*key), F.lit(1 << 52)) / float(1 << 52)
    reached, share = 0.0, math.exp(-1)
    steps = []
    for k in range(MOST_WEIGHT):
        reached += share / math.factorial(k)
        steps.append((uniform >= reached).cast("int"))
    return sum(steps[1:], steps[0])


def mismatch_rate_intervals(comparison: DataFrame, draws: int = DRAWS) -> DataFrame:
    """Mismatch rate of each left symbol and regime, with a 95% interval.

    The pairs are first summed by minute.  Each draw then weights the minutes
    anew, so its cost depends on the minutes of a market, not on its pairs.
    """
    keys = ["left_symbol", "regime"]
    differs = F.col("right_value_re") != F.col("right_value_ext")
    minutes = (
        comparison.where(F.col("right_value_re").isNotNull() & F.col("right_value_ext").isNotNull())
        .groupBy(*keys, floor_time("event_time", MICROS_PER_MINUTE).alias("minute"))
        .agg(F.count(F.lit(1)).alias("pairs"), F.count_if(differs).alias("mismatches"))
    )
    rates = minutes.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("minutes"),
        F.sum("pairs").alias("pairs"),
        (F.sum("mismatches") / F.sum("pairs")).alias("mismatch_rate"),
    )
    drawn = minutes.withColumn("draw", F.explode(F.sequence(F.lit(1), F.lit(draws))))
    weight = poisson_weight(*keys, F.unix_micros("minute"), "draw")
    resampled = (
        drawn.withColumn("weight", weight)
        .groupBy(*keys, "draw")
        .agg(F.try_divide(F.sum(F.col("weight") * F.col("mismatches")), F.sum(F.col("weight") * F.col("pairs"))).alias("rate"))
        .where("rate IS NOT NULL")
        .groupBy(*keys)
        .agg(F.percentile("rate", F.array(F.lit(0.025), F.lit(0.975))).alias("limits"))
    )
    return rates.join(resampled, keys, "left").select(
        *keys, "minutes", "pairs", "mismatch_rate",
        F.col("limits")[0].alias("rate_low"), F.col("limits")[1].alias("rate_high"),
    )
