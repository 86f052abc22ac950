-- Transition statuses, messages missing in gaps and backward steps per stream and regime.
WITH hour_rows AS (
  SELECT 'left' AS src, * FROM binance_ticks
  UNION ALL
  SELECT 'right' AS src, * FROM kucoin_ticks
), w AS (
  SELECT *, epoch_us(event_time) AS t_us,
    row_number() OVER p AS pos,
    lag(sequence) OVER p AS p_seq
  FROM hour_rows
  WHERE extraction_time_micro IS NOT NULL
    AND epoch_us(event_time) >= 1772546400000000 AND epoch_us(event_time) < 1772550000000000
  WINDOW p AS (PARTITION BY src, exchange, symbol, metric, epoch_us(event_time) // 60000000
               ORDER BY reception_time_micro, extraction_time_micro, sequence NULLS FIRST,
                        event_time, is_first_update_after_resume NULLS FIRST, value NULLS FIRST)
), s AS (
  SELECT *,
    CASE WHEN is_first_update_after_resume = 1 THEN 'first_after_resume'
         WHEN pos = 1 OR p_seq IS NULL THEN 'bucket_start'
         WHEN sequence <> p_seq + 1 THEN 'sequence_gap'
         ELSE 'valid' END AS d_status,
    CASE WHEN t_us < 1772548200000000 THEN 'calm' ELSE 'high' END AS regime
  FROM w
)
SELECT exchange, symbol, metric, regime,
       count(*) FILTER (WHERE d_status = 'valid') AS n_valid,
       count(*) FILTER (WHERE d_status = 'bucket_start') AS n_bucket_start,
       count(*) FILTER (WHERE d_status = 'sequence_gap') AS n_sequence_gap,
       count(*) FILTER (WHERE d_status = 'first_after_resume') AS n_first_after_resume,
       coalesce(sum(CASE WHEN d_status = 'sequence_gap' AND sequence - p_seq - 1 > 0
                         THEN sequence - p_seq - 1 END), 0)::BIGINT AS missing_messages,
       count(*) FILTER (WHERE d_status = 'sequence_gap' AND sequence <= p_seq) AS n_backward
FROM s GROUP BY exchange, symbol, metric, regime
