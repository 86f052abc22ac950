-- with: left_stream_timing, right_stream_timing
-- Count, rate and lag quantiles per stream and regime on both venues.
SELECT exchange, symbol, metric, regime,
       min(event_time) AS event_time,
       count(*) AS message_count,
       count(*)::DOUBLE / 1800.0 AS message_rate_per_second,
       quantile_disc(lag_micro, 0.5)::DOUBLE AS median_d0_micro,
       quantile_disc(lag_micro, 0.95)::DOUBLE AS p95_d0_micro,
       avg(lag_micro)::DOUBLE AS mean_d0_micro
FROM (SELECT * FROM left_stream_timing UNION ALL SELECT * FROM right_stream_timing)
GROUP BY exchange, symbol, metric, regime
