-- with: lag_summary
-- Median lag and message rate of each stream in the calm and the high regime.
SELECT c.exchange, c.symbol, c.metric,
       c.median_d0_micro AS calm_median_d0_micro, h.median_d0_micro AS high_median_d0_micro,
       c.message_rate_per_second AS calm_rate_per_second, h.message_rate_per_second AS high_rate_per_second,
       CASE WHEN c.median_d0_micro <> 0 THEN h.median_d0_micro / c.median_d0_micro END AS median_lag_ratio
FROM lag_summary c JOIN lag_summary h
  ON c.exchange = h.exchange AND c.symbol = h.symbol AND c.metric = h.metric
WHERE c.regime = 'calm' AND h.regime = 'high'
