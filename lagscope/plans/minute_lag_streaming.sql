-- Per stream and minute on both venues: messages, mean and maximum clamped lag.
SELECT exchange, symbol, metric,
       make_timestamp((epoch_us(event_time) // 60000000) * 60000000) AS minute,
       count(*) AS messages,
       avg(greatest(extraction_time_micro - reception_time_micro, 0))::DOUBLE AS mean_lag_micro,
       max(greatest(extraction_time_micro - reception_time_micro, 0)) AS max_lag_micro
FROM (SELECT * FROM binance_ticks UNION ALL SELECT * FROM kucoin_ticks)
WHERE extraction_time_micro IS NOT NULL
  AND epoch_us(event_time) >= 1772546400000000 AND epoch_us(event_time) < 1772550000000000
GROUP BY 1, 2, 3, 4
