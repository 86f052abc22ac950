-- with: clock_comparison, left_stream_timing, right_stream_timing
-- Lag and lag change of each compared left message and of its reception-clock match.
SELECT c.event_time, c.regime, c.metric, c.left_symbol,
       c.left_reception_time_micro, c.left_extraction_time_micro,
       lt.lag_micro AS left_lag_micro, rt.lag_micro AS right_lag_micro,
       lt.d_micro AS left_d_micro, rt.d_micro AS right_d_micro,
       lt.lag_micro - rt.lag_micro AS d_lag_micro,
       lt.d_micro - rt.d_micro AS d_d_micro
FROM clock_comparison c
LEFT JOIN left_stream_timing lt
  ON lt.metric = c.metric AND lt.symbol = c.left_symbol
 AND lt.reception_time_micro = c.left_reception_time_micro
LEFT JOIN right_stream_timing rt
  ON rt.metric = c.metric AND replace(rt.symbol, '-', '') = c.left_symbol
 AND rt.reception_time_micro = c.right_reception_time_micro
