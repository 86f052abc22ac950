-- with: episode_messages
-- One row per lag run.
SELECT exchange, symbol, metric, minute_bucket, run_id,
       min(regime) AS regime, min(run_sign) AS run_sign, min(event_time) AS event_time,
       count(*) AS run_length,
       quantile_disc(episode_size_micro, 0.5)::DOUBLE AS run_median_size_micro,
       min(reception_time_micro) AS run_start_time,
       max(reception_time_micro) AS run_end_time
FROM episode_messages
GROUP BY exchange, symbol, metric, minute_bucket, run_id
