-- with: left_stream_timing, right_stream_timing, extraction_stalls
-- The most streams are stalled at the start of a minute or of a stall, so only those moments are counted.
WITH a AS (
  SELECT exchange, reception_time_micro // 60000000 * 60000000 AS m, count(DISTINCT (symbol, metric)) AS active
  FROM (SELECT * FROM left_stream_timing UNION ALL SELECT * FROM right_stream_timing) GROUP BY ALL
), s AS (
  SELECT a.exchange, m, symbol, metric, greatest(m, stall_start_micro) AS moment
  FROM a JOIN extraction_stalls e
    ON e.exchange = a.exchange AND stall_start_micro < m + 60000000 AND stall_end_micro >= m
), c AS (
  SELECT s.exchange, m, moment, count(DISTINCT (e.symbol, e.metric)) AS together
  FROM (SELECT DISTINCT exchange, m, moment FROM s) s JOIN extraction_stalls e
    ON e.exchange = s.exchange AND moment BETWEEN stall_start_micro AND stall_end_micro
  GROUP BY ALL
)
SELECT exchange, make_timestamp(m) AS minute, active AS active_streams,
       coalesce(stalled, 0) AS stalled_streams, coalesce(peak, 0) AS peak_stalled_streams
FROM a
LEFT JOIN (SELECT exchange, m, count(DISTINCT (symbol, metric)) AS stalled FROM s GROUP BY ALL) USING (exchange, m)
LEFT JOIN (SELECT exchange, m, max(together) AS peak FROM c GROUP BY ALL) USING (exchange, m)
