-- Left-venue timing: lag, transition status and lag change per message.
WITH hour_rows AS (
  SELECT exchange, symbol, metric,
         event_time AT TIME ZONE 'UTC' AS event_time,
         reception_time_micro, extraction_time_micro, sequence, is_first_update_after_resume, value,
         epoch_us(event_time) // 60000000 AS minute_no,
         epoch_us(event_time) AS t_us
  FROM binance_ticks
  WHERE extraction_time_micro IS NOT NULL
    AND epoch_us(event_time) >= 1772546400000000
    AND epoch_us(event_time) < 1772550000000000
), with_prev AS (
  SELECT *,
    row_number() OVER w AS pos,
    lag(reception_time_micro) OVER w AS p_rec,
    lag(extraction_time_micro) OVER w AS p_ext,
    lag(sequence) OVER w AS p_seq
  FROM hour_rows
  WINDOW w AS (PARTITION BY exchange, symbol, metric, minute_no
               ORDER BY reception_time_micro, extraction_time_micro, sequence NULLS FIRST,
                        event_time, is_first_update_after_resume NULLS FIRST, value NULLS FIRST)
), classified AS (
  SELECT *,
    CASE
      WHEN is_first_update_after_resume = 1 THEN 'first_after_resume'
      WHEN pos = 1 OR p_seq IS NULL THEN 'bucket_start'
      WHEN sequence <> p_seq + 1 THEN 'sequence_gap'
      ELSE 'valid'
    END AS d_status
  FROM with_prev
)
SELECT exchange, symbol, metric, event_time, reception_time_micro, extraction_time_micro,
       sequence, is_first_update_after_resume,
       CASE WHEN t_us < 1772548200000000 THEN 'calm' ELSE 'high' END AS regime,
       greatest(extraction_time_micro - reception_time_micro, 0) AS lag_micro,
       d_status,
       CASE WHEN d_status = 'valid'
            THEN (extraction_time_micro - p_ext) - (reception_time_micro - p_rec) END AS d_micro
FROM classified
