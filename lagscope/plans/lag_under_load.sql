-- with: left_stream_timing, right_stream_timing
-- Lag by the number of messages that the venue sent within the last second.
WITH a AS (
  SELECT exchange, reception_time_micro AS ts, count(*) AS n
  FROM (SELECT * FROM binance_ticks UNION ALL SELECT * FROM kucoin_ticks) GROUP BY ALL
), l AS (
  SELECT exchange, ts, sum(n) OVER (PARTITION BY exchange ORDER BY ts
                                    RANGE BETWEEN 999999 PRECEDING AND CURRENT ROW) AS load
  FROM a
), t AS (
  SELECT t.exchange, regime, lag_micro, (2 ** floor(log2(load)))::BIGINT AS load_from
  FROM (SELECT * FROM left_stream_timing UNION ALL SELECT * FROM right_stream_timing) t
  JOIN l ON l.exchange = t.exchange AND ts = reception_time_micro
)
SELECT exchange, regime, load_from, count(*) AS messages,
       quantile_disc(lag_micro, 0.5)::DOUBLE AS median_lag_micro,
       quantile_disc(lag_micro, 0.95)::DOUBLE AS p95_lag_micro,
       count(*) FILTER (WHERE lag_micro >= 100000) AS stalled_messages,
       count(*) FILTER (WHERE lag_micro >= 100000) / count(*) AS stalled_share
FROM t GROUP BY ALL
