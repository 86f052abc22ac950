-- How often extraction precedes reception, per stream and regime, on both venues.
WITH r AS (
  SELECT exchange, symbol, metric, reception_time_micro, extraction_time_micro, epoch_us(event_time) AS t_us
  FROM binance_ticks
  UNION ALL
  SELECT exchange, symbol, metric, reception_time_micro, extraction_time_micro, epoch_us(event_time) AS t_us
  FROM kucoin_ticks
)
SELECT exchange, symbol, metric,
       CASE WHEN t_us < 1772548200000000 THEN 'calm' ELSE 'high' END AS regime,
       count(*) AS rows,
       count(*) FILTER (WHERE extraction_time_micro < reception_time_micro) AS negative_lag_rows,
       (count(*) FILTER (WHERE extraction_time_micro < reception_time_micro))::DOUBLE / count(*) AS negative_lag_share,
       min(extraction_time_micro - reception_time_micro) AS min_raw_lag_micro
FROM r
WHERE extraction_time_micro IS NOT NULL AND t_us >= 1772546400000000 AND t_us < 1772550000000000
GROUP BY 1, 2, 3, 4
