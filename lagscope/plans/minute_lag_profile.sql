-- with: left_stream_timing, right_stream_timing
-- Per stream and minute on both venues: counts, lag quantiles and maximum, statuses.
SELECT exchange, symbol, metric,
       make_timestamp((epoch_us(event_time) // 60000000) * 60000000) AS minute,
       count(*) AS messages,
       quantile_disc(lag_micro, 0.5)::DOUBLE AS median_lag_micro,
       quantile_disc(lag_micro, 0.95)::DOUBLE AS p95_lag_micro,
       max(lag_micro) AS max_lag_micro,
       count(*) FILTER (WHERE d_status = 'valid') AS n_valid,
       count(*) FILTER (WHERE d_status = 'sequence_gap') AS n_sequence_gap
FROM (SELECT * FROM left_stream_timing UNION ALL SELECT * FROM right_stream_timing)
GROUP BY 1, 2, 3, 4
