-- with: left_stream_timing, right_stream_timing
-- A stall's last message is a stalled one whose next is not; its recovery is the first later message at the median.
WITH t AS (
  SELECT *, row_number() OVER w AS pos, coalesce(lead(lag_micro) OVER w, -1) AS next_lag
  FROM (SELECT * FROM left_stream_timing UNION ALL SELECT * FROM right_stream_timing)
  WINDOW w AS (PARTITION BY exchange, symbol, metric
               ORDER BY reception_time_micro, extraction_time_micro, sequence NULLS FIRST, event_time, lag_micro)
), med AS (
  SELECT exchange, symbol, metric, quantile_disc(lag_micro, 0.5) AS median
  FROM t WHERE regime = 'calm' GROUP BY ALL
), ok AS (
  SELECT exchange, symbol, metric, pos, reception_time_micro AS back
  FROM t JOIN med USING (exchange, symbol, metric) WHERE lag_micro <= median
), r AS (
  SELECT s.exchange, s.symbol, s.metric, ok.back - s.reception_time_micro AS recovery
  FROM (SELECT * FROM t WHERE lag_micro >= 100000 AND next_lag < 100000) s
  ASOF LEFT JOIN ok ON s.exchange = ok.exchange AND s.symbol = ok.symbol AND s.metric = ok.metric AND s.pos < ok.pos
)
SELECT exchange, symbol, metric, any_value(median)::DOUBLE AS calm_median_micro, count(*) AS stalls,
       count(recovery) AS recovered_stalls, quantile_disc(recovery, 0.5)::DOUBLE AS median_recovery_micro,
       max(recovery) AS max_recovery_micro
FROM r LEFT JOIN med USING (exchange, symbol, metric)
GROUP BY exchange, symbol, metric
