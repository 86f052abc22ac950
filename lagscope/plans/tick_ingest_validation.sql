-- Rows read and quarantined per raw table, and what the timing jobs will drop.
WITH t AS (
  SELECT 'binance_ticks' AS source_table, *,
         event_time IS NULL OR exchange IS NULL OR symbol IS NULL OR metric IS NULL
           OR reception_time_micro IS NULL OR exchange <> 'EXCHANGE_BINANCE' AS bad
  FROM binance_ticks
  UNION ALL
  SELECT 'kucoin_ticks' AS source_table, *,
         event_time IS NULL OR exchange IS NULL OR symbol IS NULL OR metric IS NULL
           OR reception_time_micro IS NULL OR exchange <> 'EXCHANGE_KUCOIN' AS bad
  FROM kucoin_ticks
), g AS (
  SELECT source_table, count(*) AS copies
  FROM t WHERE NOT bad
  GROUP BY source_table, event_time, exchange, symbol, metric, value, sequence,
           reception_time_micro, extraction_time_micro, is_first_update_after_resume
)
SELECT t.source_table, count(*) AS rows_read,
       count(*) FILTER (WHERE bad) AS rows_quarantined,
       count(*) FILTER (WHERE NOT bad AND epoch_us(event_time) >= 1772546400000000
                               AND epoch_us(event_time) < 1772550000000000) AS rows_in_hour,
       count(*) FILTER (WHERE NOT bad AND extraction_time_micro IS NULL) AS rows_null_extraction,
       any_value(r.rows_repeated) AS rows_repeated
FROM t JOIN (SELECT source_table, (sum(copies) - count(*))::BIGINT AS rows_repeated FROM g GROUP BY source_table) r
  USING (source_table)
GROUP BY t.source_table
