-- with: clock_comparison, episode_messages, lag_episodes
-- Compared pairs whose reception-clock right match lies in a lag run.
WITH joined AS (
  SELECT b.*, em.symbol AS right_symbol, em.run_id, em.minute_bucket,
         e.run_length, e.run_median_size_micro, e.run_sign,
         CASE WHEN b.right_value_re <> 0 AND b.left_value_re / b.right_value_re > 0
              THEN log10(b.left_value_re / b.right_value_re) END AS g_re,
         CASE WHEN b.right_value_ext <> 0 AND b.left_value_ext / b.right_value_ext > 0
              THEN log10(b.left_value_ext / b.right_value_ext) END AS g_ext
  FROM clock_comparison b
  JOIN episode_messages em
    ON em.metric = b.metric AND em.regime = b.regime
   AND em.reception_time_micro = b.right_reception_time_micro
   AND replace(em.symbol, '-', '') = b.left_symbol
  JOIN lag_episodes e
    ON em.metric = e.metric AND em.regime = e.regime AND em.symbol = e.symbol
   AND em.run_id = e.run_id AND e.minute_bucket = em.minute_bucket
)
SELECT event_time, left_symbol, right_symbol, left_sequence, regime,
       left_reception_time_micro, left_extraction_time_micro, left_value_re, left_value_ext,
       right_reception_time_micro, right_extraction_time_micro, right_value_re, right_value_ext,
       right_sequence_re, right_sequence_ext,
       CASE WHEN right_value_re IS NULL OR right_value_ext IS NULL THEN NULL
            WHEN right_value_re <> right_value_ext THEN 1 ELSE 0 END AS is_mismatch,
       CASE WHEN g_re * g_ext > 0 THEN 0 ELSE 1 END AS sign_flip,
       run_id, minute_bucket, run_length, run_median_size_micro, run_sign
FROM joined
