-- Right-venue ticks of the analysis hour, every column unchanged.
SELECT event_time AT TIME ZONE 'UTC' AS event_time, exchange, symbol, metric, value, sequence,
       reception_time_micro, extraction_time_micro, is_first_update_after_resume
FROM kucoin_ticks
WHERE epoch_us(event_time) >= 1772546400000000 AND epoch_us(event_time) < 1772550000000000
