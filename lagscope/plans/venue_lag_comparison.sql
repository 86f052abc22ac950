-- with: left_stream_timing, right_stream_timing
-- Both venues' counts and median lags per market, metric and regime.
WITH l AS (
  SELECT symbol AS normalized_symbol, metric, regime, count(*) AS n,
         quantile_disc(lag_micro, 0.5)::DOUBLE AS med
  FROM left_stream_timing GROUP BY 1, 2, 3
), r AS (
  SELECT replace(symbol, '-', '') AS normalized_symbol, metric, regime, count(*) AS n,
         quantile_disc(lag_micro, 0.5)::DOUBLE AS med
  FROM right_stream_timing GROUP BY 1, 2, 3
)
SELECT l.normalized_symbol, l.metric, l.regime, l.n AS left_messages, r.n AS right_messages,
       l.med AS left_median_d0_micro, r.med AS right_median_d0_micro, l.med - r.med AS median_lag_difference
FROM l JOIN r USING (normalized_symbol, metric, regime)
