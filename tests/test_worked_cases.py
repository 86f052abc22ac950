"""Hand-worked cases: small streams built here with known answers."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from lagscope.config import DEFAULT_CONFIG
from lagscope.functions.columns import (
    dislocation_bps,
    log10_ratio,
    mismatch_flag,
    sign_flip_product,
    sign_flip_ratio,
)
from lagscope.operators import compare
from lagscope.operators import episodes as ep
from lagscope.operators.asof import EXTRACTION, RECEPTION, pairs
from lagscope.operators.timing import stream_timing
from lagscope.sources.ticks import TICK_SCHEMA

T0 = DEFAULT_CONFIG.start_us  # 2026-03-03 14:00:00 UTC
S = 1_000_000


def ticks(spark, rows):
    """rows: (exchange, symbol, metric, value, sequence, reception_us, extraction_us, resume)."""
    df = spark.createDataFrame(
        rows,
        "exchange string, symbol string, metric string, value double, sequence bigint, "
        "reception_time_micro bigint, extraction_time_micro bigint, is_first_update_after_resume bigint",
    )
    event = F.timestamp_micros(F.col("reception_time_micro") - F.pmod("reception_time_micro", F.lit(1000)))
    return df.withColumn("event_time", event).select(*TICK_SCHEMA.fieldNames())


# One right-venue stream: (reception s after 14:00, raw lag us, sequence, resume).
STREAM = [
    (1, 100, 1, 0),
    (2, 150, 2, 0),
    (3, 170, 3, 0),
    (4, 900, 5, 0),
    (5, 930, 6, 0),
    (6, 930, 7, 0),
    (7, 940, 8, 0),
    (8, -60, 9, 0),
    (9, -100, 10, 0),
    (10, None, 11, 0),
    (11, 200, 12, 0),
    (12, 300, 13, 1),
    (60, 400, 14, 0),
    (61, 390, 15, 0),
]
EXPECTED_TIMING = {
    1: (100, "bucket_start", None),
    2: (150, "valid", 50),
    3: (170, "valid", 20),
    4: (900, "sequence_gap", None),
    5: (930, "valid", 30),
    6: (930, "valid", 0),
    7: (940, "valid", 10),
    8: (0, "valid", -1000),
    9: (0, "valid", -40),
    11: (200, "sequence_gap", None),
    12: (300, "first_after_resume", None),
    60: (400, "bucket_start", None),
    61: (390, "valid", -10),
}


@pytest.fixture(scope="module")
def stream(spark):
    rows = [
        ("EXCHANGE_KUCOIN", "BTC-USDT", "mid_price", 1.0, seq, T0 + s * S, None if lag is None else T0 + s * S + lag, r)
        for s, lag, seq, r in STREAM
    ]
    return ticks(spark, rows)


@pytest.mark.parametrize("target_rows", [None, 2, 1_000_000])
def test_timing_statuses(stream, target_rows):
    from dataclasses import replace

    config = replace(DEFAULT_CONFIG, slice_target_rows=target_rows)
    got = {
        (r["reception_time_micro"] - T0) // S: (r["lag_micro"], r["d_status"], r["d_micro"])
        for r in stream_timing(stream, config).collect()
    }
    assert got == EXPECTED_TIMING


def test_runs(stream):
    runs = ep.collapse_runs(ep.episode_messages(stream_timing(stream)))
    got = sorted(
        (r["minute_bucket"].minute, r["run_id"], r["run_sign"], r["run_length"], r["run_median_size_micro"])
        for r in runs.collect()
    )
    assert got == [(0, 1, 1, 3, 30.0), (0, 2, 1, 1, 10.0), (0, 3, -1, 2, 40.0), (1, 1, -1, 1, 10.0)]


def test_stream_metrics(stream):
    timing = stream_timing(stream)
    runs = ep.collapse_runs(ep.episode_messages(timing))
    rows = {r["run_type"]: r for r in ep.stream_metrics(timing, runs).collect()}
    for r in rows.values():
        assert r["message_count"] == 13
        assert r["message_rate_per_second"] == pytest.approx(13 / 1800)
        assert (r["median_d0_micro"], r["p95_d0_micro"]) == (300.0, 940.0)
        assert r["mean_d0_micro"] == pytest.approx(416.153846, abs=1e-6)
    s, c = rows["stretching"], rows["compression"]
    assert (s["episode_count"], s["total_run_transitions"], s["persistent_run_share"]) == (2, 4, 0.75)
    assert (s["median_persistent_run_size_micro"], s["median_non_persistent_run_size_micro"]) == (30.0, 10.0)
    assert s["std_persistent_run_size_micro"] is None and s["std_non_persistent_run_size_micro"] is None
    assert (c["episode_count"], c["total_run_transitions"], c["persistent_run_share"]) == (2, 3, 0.0)
    assert c["median_persistent_run_size_micro"] is None
    assert c["median_non_persistent_run_size_micro"] == 10.0
    assert c["std_non_persistent_run_size_micro"] == pytest.approx(21.213203, abs=1e-6)
    quantiles = ep.persistent_run_quantiles(runs).collect()
    assert [(q["regime"], q["run_sign"], q["persistent_run_length_p50_q05"], q["n_streams"]) for q in quantiles] == [
        ("calm", 1, 3.0, 1)
    ]


def test_one_message_stream_keeps_a_metrics_row(spark):
    one = ticks(spark, [("EXCHANGE_KUCOIN", "ETH-USDT", "spread", 0.5, 7, T0 + S, T0 + S + 5, 0)])
    timing = stream_timing(one)
    rows = ep.stream_metrics(timing, ep.collapse_runs(ep.episode_messages(timing))).collect()
    assert len(rows) == 1 and rows[0]["run_sign"] is None and rows[0]["episode_count"] is None


# Pairing: right BTC-USDT rows (reception s, extraction s, price), left BTCUSDT rows.
RIGHT = [(1, 2, 100.0), (5, 9, 102.0), (20, 21, 101.0)]
LEFT = [(0, 1, 101.0), (4, 10, 102.0), (5, 6, 101.0), (10, 11, 103.0), (59, 60, 101.0), (60, 61, 101.0)]


@pytest.fixture(scope="module")
def venues(spark):
    right = ticks(
        spark,
        [
            ("EXCHANGE_KUCOIN", "BTC-USDT", "mid_price", p, i + 1, T0 + r * S, T0 + e * S, 0)
            for i, (r, e, p) in enumerate(RIGHT)
        ],
    )
    left = ticks(
        spark,
        [
            ("EXCHANGE_BINANCE", "BTCUSDT", "mid_price", p, i + 1, T0 + r * S, T0 + e * S, 0)
            for i, (r, e, p) in enumerate(LEFT)
        ],
    )
    return left, right


def test_matches_on_both_clocks(venues):
    left, right = venues
    re = {r["left_sequence"]: r["right_sequence"] for r in pairs(left, right, RECEPTION).collect()}
    ext = {r["left_sequence"]: r["right_sequence"] for r in pairs(left, right, EXTRACTION).collect()}
    assert re == {1: None, 2: 1, 3: 2, 4: 2, 5: 3, 6: None}
    assert ext == {1: None, 2: 2, 3: 1, 4: 2, 5: 3, 6: None}
    unbounded = {r["left_sequence"]: r["right_sequence"] for r in pairs(left, right, RECEPTION, chunked=False).collect()}
    assert unbounded == {**re, 6: 3}


def test_scores_and_flips(venues):
    left, right = venues
    comparison = compare.clock_comparison(pairs(left, right, RECEPTION), pairs(left, right, EXTRACTION))
    scored = comparison.select(
        "left_sequence",
        mismatch_flag("right_value_re", "right_value_ext", True).alias("mismatch"),
        dislocation_bps("left_value_re", "right_value_re").alias("bps_re"),
        dislocation_bps("left_value_ext", "right_value_ext").alias("bps_ext"),
        dislocation_bps("right_value_re", "right_value_ext").alias("error"),
        sign_flip_product(
            log10_ratio("left_value_re", "right_value_re"), log10_ratio("left_value_ext", "right_value_ext")
        ).alias("flip_product"),
        sign_flip_ratio(
            dislocation_bps("left_value_re", "right_value_re"), dislocation_bps("left_value_ext", "right_value_ext")
        ).alias("flip_ratio"),
    )
    got = {r["left_sequence"]: r for r in scored.collect()}

    def close(a, b):
        return (a is None and b is None) or (a is not None and b is not None and math.isclose(a, b, abs_tol=1e-3))

    expected = {
        1: (None, None, None, None, 1, 1),
        2: (1, 86.002, 0.0, -86.002, 1, 0),
        3: (1, -42.788, 43.214, 86.002, 1, 1),
        4: (0, 42.371, 42.371, 0.0, 0, 0),
        5: (0, 0.0, 0.0, 0.0, 1, 1),
        6: (None, None, None, None, 1, 1),
    }
    for seq, (mis, re, ext, err, fp, fr) in expected.items():
        r = got[seq]
        assert r["mismatch"] == mis
        assert close(r["bps_re"], re) and close(r["bps_ext"], ext) and close(r["error"], err)
        assert (r["flip_product"], r["flip_ratio"]) == (fp, fr)


def test_tied_right_clocks(spark):
    right = ticks(
        spark,
        [
            ("EXCHANGE_KUCOIN", "BTC-USDT", "mid_price", 100.0, 1, T0 + S, T0 + S, 0),
            ("EXCHANGE_KUCOIN", "BTC-USDT", "mid_price", 101.0, 2, T0 + S, T0 + S, 0),
        ],
    )
    left = ticks(spark, [("EXCHANGE_BINANCE", "BTCUSDT", "mid_price", 100.5, 9, T0 + 2 * S, T0 + 2 * S, 0)])
    last = pairs(left, right, RECEPTION).collect()
    assert [(r["right_sequence"], r["right_value"]) for r in last] == [(2, 101.0)]
    every = sorted(r["right_sequence"] for r in pairs(left, right, RECEPTION, ties="all").collect())
    assert every == [1, 2]


def test_latest_right_price_null_stays_null(spark):
    right = ticks(
        spark,
        [
            ("EXCHANGE_KUCOIN", "BTC-USDT", "mid_price", 100.0, 1, T0 + S, T0 + S, 0),
            ("EXCHANGE_KUCOIN", "BTC-USDT", "mid_price", None, 2, T0 + 2 * S, T0 + 2 * S, 0),
        ],
    )
    left = ticks(spark, [("EXCHANGE_BINANCE", "BTCUSDT", "mid_price", 100.5, 9, T0 + 3 * S, T0 + 3 * S, 0)])
    (row,) = pairs(left, right, RECEPTION).collect()
    assert (row["right_sequence"], row["right_value"]) == (2, None)


def test_null_extraction_clock(spark):
    right = ticks(
        spark,
        [
            ("EXCHANGE_KUCOIN", "BTC-USDT", "mid_price", 100.0, 1, T0 + S, T0 + S, 0),
            ("EXCHANGE_KUCOIN", "BTC-USDT", "mid_price", 99.0, 2, T0 + 2 * S, None, 0),
        ],
    )
    left = ticks(
        spark,
        [
            ("EXCHANGE_BINANCE", "BTCUSDT", "mid_price", 100.5, 8, T0 + 3 * S, None, 0),
            ("EXCHANGE_BINANCE", "BTCUSDT", "mid_price", 100.5, 9, T0 + 3 * S, T0 + 3 * S, 0),
        ],
    )
    got = {r["left_sequence"]: r["right_sequence"] for r in pairs(left, right, EXTRACTION).collect()}
    assert got == {8: None, 9: 1}


def test_range_and_regime_edges(spark):
    split, pair_end, end = DEFAULT_CONFIG.regime_split_us, DEFAULT_CONFIG.pairing_end_us, DEFAULT_CONFIG.end_us
    rows = ticks(
        spark,
        [
            ("EXCHANGE_KUCOIN", "BTC-USDT", "mid_price", 1.0, 1, split, split + 5, 0),
            ("EXCHANGE_KUCOIN", "BTC-USDT", "mid_price", 1.0, 2, pair_end, pair_end + 5, 0),
            ("EXCHANGE_KUCOIN", "BTC-USDT", "mid_price", 1.0, 3, end, end + 5, 0),
        ],
    )
    timing = {r["sequence"]: r["regime"] for r in stream_timing(rows).collect()}
    assert timing == {1: "high", 2: "high"}
    left = rows.withColumn("exchange", F.lit("EXCHANGE_BINANCE")).withColumn("symbol", F.lit("BTCUSDT"))
    paired = {r["left_sequence"] for r in pairs(left, rows, RECEPTION).collect()}
    assert paired == {1}


def test_resent_message_counts_once_per_reception_in_churn(spark):
    """Three messages received, the second one twice: two switches on each clock."""
    from lagscope.operators.compare import clock_comparison
    from lagscope.operators.reports import pair_match_churn

    # event time, sequence, clock, matched right sequence
    received = [(0, 1, 100, 7), (1, 2, 200, 8), (2, 2, 300, 9)]
    extracted = [(0, 1, 110, 7), (1, 2, 210, 8), (2, 2, 310, 9)]

    def side(rows, name):
        return spark.createDataFrame(rows, f"t long, left_sequence long, left_{name} long, right_sequence long").selectExpr(
            "timestamp_micros(t) AS event_time", "'AB' AS normalized_symbol", "'AB' AS left_symbol", "'calm' AS regime",
            "'mid_price' AS metric", "left_sequence", f"left_{name}", "right_sequence",
            f"left_{name} AS right_{name}", "1D AS left_value", "1D AS right_value",
        )

    comparison = clock_comparison(side(received, "reception_time_micro"), side(extracted, "extraction_time_micro"))
    assert comparison.count() == 5
    row = pair_match_churn(comparison).first()
    assert (row["left_messages"], row["switches_re"], row["switches_ext"], row["switches_both"]) == (3, 2, 2, 2)
