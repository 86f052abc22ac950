-- with: left_stream_timing, right_stream_timing
-- Maximal runs of consecutive messages of a stream with lag at or above 100 ms.
WITH t AS (
  SELECT *, CASE WHEN lag_micro >= 100000 THEN 1 ELSE 0 END AS st
  FROM (SELECT * FROM left_stream_timing UNION ALL SELECT * FROM right_stream_timing)
), m AS (
  SELECT *, CASE WHEN st = 1 AND coalesce(lag(st) OVER w, 0) <> 1 THEN 1 ELSE 0 END AS starts
  FROM t
  WINDOW w AS (PARTITION BY exchange, symbol, metric
               ORDER BY reception_time_micro, extraction_time_micro, sequence NULLS FIRST, event_time, lag_micro)
), n AS (
  SELECT *, sum(starts) OVER (PARTITION BY exchange, symbol, metric
               ORDER BY reception_time_micro, extraction_time_micro, sequence NULLS FIRST, event_time, lag_micro
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS stall
  FROM m
)
SELECT exchange, symbol, metric,
       min(reception_time_micro) AS stall_start_micro, max(reception_time_micro) AS stall_end_micro,
       count(*) AS rows, max(lag_micro) AS max_lag_micro
FROM n WHERE st = 1
GROUP BY exchange, symbol, metric, stall
