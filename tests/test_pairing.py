"""As-of pairing against an inequality join, and its laws."""

from __future__ import annotations

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from lagscope.config import DEFAULT_CONFIG
from lagscope.operators.asof import RECEPTION, pairs
from lagscope.plans import pairing
from lagscope.plans.inputs import left_ticks, right_ticks

JOBS = ["pairs_by_reception", "pairs_by_extraction", "pairs_unbounded_asof", "pairs_all_ties"]


def test_slicing_does_not_change_pairs(spark, odd_dir):
    left, right = left_ticks(spark, odd_dir), right_ticks(spark, odd_dir)
    a = pairs(left, right, RECEPTION, replace(DEFAULT_CONFIG, slice_target_rows=3))
    b = pairs(left, right, RECEPTION, replace(DEFAULT_CONFIG, slice_target_rows=None))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_match_never_later_than_left(spark, sf001):
    df = pairing.pairs_by_reception(spark, sf001)
    late = df.where(F.col("right_reception_time_micro") > F.col("left_reception_time_micro"))
    assert late.count() == 0
