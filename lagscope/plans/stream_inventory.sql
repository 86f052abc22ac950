-- Size, time span, sequence range and rows outside the analysis hour of every stream.
SELECT exchange, symbol, metric, count(*) AS rows,
       min(event_time AT TIME ZONE 'UTC') AS first_event_time,
       max(event_time AT TIME ZONE 'UTC') AS last_event_time,
       min(sequence) AS min_sequence, max(sequence) AS max_sequence,
       count(*) FILTER (WHERE extraction_time_micro IS NULL) AS null_extraction_rows,
       count(*) FILTER (WHERE NOT (epoch_us(event_time) >= 1772546400000000
                                  AND epoch_us(event_time) < 1772550000000000)) AS rows_outside_hour
FROM (SELECT * FROM binance_ticks UNION ALL SELECT * FROM kucoin_ticks)
GROUP BY exchange, symbol, metric
