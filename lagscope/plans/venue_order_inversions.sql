-- with: left_stream_timing, right_stream_timing
-- Pairs of a market's messages on the two venues that were extracted in the opposite order to their arrival.
WITH a AS (
  SELECT row_number() OVER () AS id, symbol, metric, regime, reception_time_micro AS r, extraction_time_micro AS e
  FROM left_stream_timing
), b AS (
  SELECT replace(symbol, '-', '') AS symbol, metric, reception_time_micro AS r, extraction_time_micro AS e
  FROM right_stream_timing
), inverted AS (
  SELECT a.id, count(*) AS n FROM a JOIN b ON b.symbol = a.symbol AND b.metric = a.metric
   AND ((b.r < a.r AND b.e > a.e) OR (b.r > a.r AND b.e < a.e))
  GROUP BY a.id
)
SELECT a.symbol AS left_symbol, a.metric, a.regime, count(*) AS left_messages,
       coalesce(sum(n), 0)::BIGINT AS inversions, count(n) AS inverted_messages, count(n) / count(*) AS inverted_share
FROM a LEFT JOIN inverted USING (id)
WHERE (a.symbol, a.metric) IN (SELECT (symbol, metric) FROM b)
GROUP BY ALL
