-- with: lag_episodes
-- Spread across streams of persistent run lengths per regime and direction.
WITH per_stream AS (
  SELECT exchange, symbol, metric, regime, run_sign,
         quantile_disc(run_length, 0.5)::DOUBLE AS p50,
         quantile_disc(run_length, 0.95)::DOUBLE AS p95,
         count(*) AS n_runs
  FROM lag_episodes
  WHERE regime IN ('calm', 'high') AND run_sign IN (-1, 1) AND run_length >= 3
  GROUP BY exchange, symbol, metric, regime, run_sign
)
SELECT regime, run_sign,
       TIMESTAMP '2026-03-03 14:00:00' AS event_time,
       quantile_disc(p50, 0.05)::DOUBLE AS persistent_run_length_p50_q05,
       quantile_disc(p50, 0.95)::DOUBLE AS persistent_run_length_p50_q95,
       quantile_disc(p95, 0.05)::DOUBLE AS persistent_run_length_p95_q05,
       quantile_disc(p95, 0.95)::DOUBLE AS persistent_run_length_p95_q95,
       count(*) AS n_streams,
       sum(n_runs)::BIGINT AS persistent_episode_count
FROM per_stream
GROUP BY regime, run_sign
