-- Exactly repeated rows in both raw tables, with their copy counts.
SELECT event_time AT TIME ZONE 'UTC' AS event_time, exchange, symbol, metric, value, sequence,
       reception_time_micro, extraction_time_micro, is_first_update_after_resume, source_table,
       count(*) AS copies
FROM (SELECT *, 'binance_ticks' AS source_table FROM binance_ticks
      UNION ALL SELECT *, 'kucoin_ticks' AS source_table FROM kucoin_ticks)
GROUP BY ALL
HAVING count(*) > 1
