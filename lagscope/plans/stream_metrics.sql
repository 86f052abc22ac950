-- with: right_stream_timing, lag_episodes
-- Lag statistics per stream-regime, with run statistics per direction.
WITH d AS (
  SELECT exchange, symbol, metric, regime,
         min(event_time) AS event_time,
         count(*) AS message_count,
         count(*)::DOUBLE / 1800.0 AS message_rate_per_second,
         quantile_disc(lag_micro, 0.5)::DOUBLE AS median_d0_micro,
         quantile_disc(lag_micro, 0.95)::DOUBLE AS p95_d0_micro,
         avg(lag_micro)::DOUBLE AS mean_d0_micro
  FROM right_stream_timing
  GROUP BY exchange, symbol, metric, regime
), e AS (
  SELECT exchange, symbol, metric, regime, run_sign,
         count(*) AS episode_count,
         quantile_disc(run_length, 0.5)::DOUBLE AS median_run_length,
         quantile_disc(run_length, 0.95)::DOUBLE AS p95_run_length,
         sum(run_length)::BIGINT AS total_run_transitions,
         sum(CASE WHEN run_length >= 3 THEN run_length ELSE 0 END)::BIGINT AS persistent_run_transitions,
         sum(CASE WHEN run_length >= 3 THEN 1 ELSE 0 END)::BIGINT AS persistent_episode_count,
         sum(CASE WHEN run_length >= 3 THEN run_length ELSE 0 END)::DOUBLE / sum(run_length)::DOUBLE AS persistent_run_share,
         quantile_disc(CASE WHEN run_length >= 3 THEN run_median_size_micro END, 0.5)::DOUBLE AS median_persistent_run_size_micro,
         stddev_samp(CASE WHEN run_length >= 3 THEN run_median_size_micro END) AS std_persistent_run_size_micro,
         quantile_disc(CASE WHEN run_length < 3 THEN run_median_size_micro END, 0.5)::DOUBLE AS median_non_persistent_run_size_micro,
         stddev_samp(CASE WHEN run_length < 3 THEN run_median_size_micro END) AS std_non_persistent_run_size_micro
  FROM lag_episodes
  WHERE run_sign IN (-1, 1)
  GROUP BY exchange, symbol, metric, regime, run_sign
)
SELECT d.exchange, d.symbol, d.metric, d.regime, e.run_sign, d.event_time,
       d.message_count, d.message_rate_per_second, d.median_d0_micro, d.p95_d0_micro, d.mean_d0_micro,
       CASE WHEN e.run_sign = -1 THEN 'compression' WHEN e.run_sign = 1 THEN 'stretching' END AS run_type,
       e.episode_count, e.median_run_length, e.p95_run_length, e.total_run_transitions,
       e.persistent_run_transitions, e.persistent_episode_count, e.persistent_run_share,
       e.median_persistent_run_size_micro, e.std_persistent_run_size_micro,
       e.median_non_persistent_run_size_micro, e.std_non_persistent_run_size_micro
FROM d LEFT JOIN e
  ON d.exchange = e.exchange AND d.symbol = e.symbol AND d.metric = e.metric AND d.regime = e.regime
