-- Mid prices of both venues in the pairing range, with normalized symbol and regime.
SELECT event_time AT TIME ZONE 'UTC' AS event_time, exchange, symbol, metric, value, sequence,
       reception_time_micro, extraction_time_micro, is_first_update_after_resume,
       CASE WHEN exchange = 'EXCHANGE_KUCOIN' THEN replace(symbol, '-', '') ELSE symbol END AS normalized_symbol,
       CASE WHEN epoch_us(event_time) < 1772548200000000 THEN 'calm' ELSE 'high' END AS regime
FROM (SELECT * FROM binance_ticks UNION ALL SELECT * FROM kucoin_ticks)
WHERE metric = 'mid_price'
  AND epoch_us(event_time) >= 1772546400000000 AND epoch_us(event_time) < 1772549700000000
