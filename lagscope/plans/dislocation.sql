-- with: clock_comparison, relative_timing
-- Fresh compared pairs with base-10 price gaps on both clocks, pairing error and flags.
WITH fresh AS (
  SELECT m.event_time, m.left_symbol, m.regime, m.left_sequence, m.right_value_re, m.right_value_ext,
         m.left_reception_time_micro, m.left_extraction_time_micro,
         m.left_value_re, m.left_value_ext,
         r.d_lag_micro, r.d_d_micro, r.left_lag_micro, r.right_lag_micro, r.left_d_micro, r.right_d_micro,
         q.q_d_arrival_p50, q.q_d_extraction_p50
  FROM clock_comparison m
  JOIN relative_timing r
    ON r.left_symbol = m.left_symbol AND r.regime = m.regime AND r.metric = m.metric
   AND r.left_reception_time_micro = m.left_reception_time_micro
   AND r.left_extraction_time_micro = m.left_extraction_time_micro
  JOIN cadence_limits q
    ON q.metric = m.metric AND q.regime = m.regime AND replace(q.symbol, '-', '') = m.left_symbol
  WHERE m.right_value_re IS NOT NULL AND m.right_value_ext IS NOT NULL AND q.q_d_arrival_p50 IS NOT NULL
    AND 10 * q.q_d_arrival_p50 > abs(m.left_reception_time_micro - m.right_reception_time_micro)
    AND 10 * q.q_d_extraction_p50 > abs(m.left_extraction_time_micro - m.right_extraction_time_micro)
), scored AS (
  SELECT *,
    CASE WHEN right_value_re <> 0 AND left_value_re / right_value_re > 0
         THEN 10000 * log10(left_value_re / right_value_re) END AS bps_re,
    CASE WHEN right_value_ext <> 0 AND left_value_ext / right_value_ext > 0
         THEN 10000 * log10(left_value_ext / right_value_ext) END AS bps_ext,
    CASE WHEN right_value_ext <> 0 AND right_value_re / right_value_ext > 0
         THEN 10000 * log10(right_value_re / right_value_ext) END AS err
  FROM fresh
)
SELECT event_time, left_symbol, regime, left_sequence, right_value_re, right_value_ext,
       left_reception_time_micro, left_extraction_time_micro,
       CASE WHEN right_value_re <> right_value_ext THEN 1 ELSE 0 END AS is_mismatch,
       bps_re AS mid_price_dislocation_bps_re, bps_ext AS mid_price_dislocation_bps_ext, err AS error_bps,
       CASE WHEN (bps_re > 0 AND bps_ext >= 0) OR (bps_re < 0 AND bps_ext < 0) THEN 0 ELSE 1 END AS sign_flip,
       d_lag_micro, d_d_micro, left_lag_micro, right_lag_micro, left_d_micro, right_d_micro,
       q_d_arrival_p50, q_d_extraction_p50
FROM scored
