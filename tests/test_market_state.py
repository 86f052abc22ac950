"""Market state jobs against SQL, also with ordered passes cut into small slices."""

from __future__ import annotations

from dataclasses import replace

import numpy as np
import pytest

from lagscope.config import DEFAULT_CONFIG
from lagscope.operators.order_inversions import inversions
from lagscope.plans import market_state, pairing
from tests.helpers import assert_same_rows, duck, load_sql, rows_of_spark

SLICED = replace(DEFAULT_CONFIG, slice_target_rows=50)
JOBS = ["market_state_by_clock", "crossed_market_windows", "venue_order_inversions"]


@pytest.mark.parametrize("folder", ["sf0001", "odd_dir"])
def test_lead_lag_matches_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(market_state.lead_lag_by_clock(spark, data_dir), duck(data_dir), load_sql("lead_lag_by_clock"))


def test_opposite_price_is_that_of_the_pairing(spark, sf0001):
    state = market_state.market_state_by_clock(spark, sf0001)
    for clock, pairs in (("re", pairing.pairs_by_reception), ("ext", pairing.pairs_by_extraction)):
        own = state.where(state.clock == clock).withColumnRenamed("right_mid_price", "right_value")
        columns = ["left_symbol", "event_time", "left_sequence", "right_value"]
        assert rows_of_spark(own, columns) == rows_of_spark(pairs(spark, sf0001), columns)


def test_inversions_match_all_pairs():
    pick = np.random.default_rng(5)
    for size in (0, 1, 2, 7, 60):
        r, e, group = (pick.integers(0, top, size) for top in (12, 12, 3))
        right = pick.random(size) < 0.5
        expected = [
            sum(
                bool(right[j]) and group[i] == group[j] and (r[j] - r[i]) * (e[j] - e[i]) < 0 for j in range(size)
            )
            for i in range(size)
        ]
        assert inversions(r, e, right, group).tolist() == expected
