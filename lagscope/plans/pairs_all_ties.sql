-- Every right mid price tied at the latest clock at or before each left one, within chunk reach.
WITH l AS (
  SELECT row_number() OVER () AS lid, event_time AT TIME ZONE 'UTC' AS event_time, symbol, metric,
         sequence, reception_time_micro AS clk, value,
         (epoch_us(event_time) - 1772546400000000) // 30000000 AS chunk
  FROM binance_ticks
  WHERE metric = 'mid_price'
    AND epoch_us(event_time) >= 1772546400000000 AND epoch_us(event_time) < 1772549700000000
), r AS (
  SELECT replace(symbol, '-', '') AS ns, sequence, reception_time_micro AS clk,
         extraction_time_micro AS other, value,
         (epoch_us(event_time) - 1772546400000000) // 30000000 AS chunk
  FROM kucoin_ticks
  WHERE metric = 'mid_price' AND reception_time_micro IS NOT NULL
    AND epoch_us(event_time) >= 1772546400000000 AND epoch_us(event_time) < 1772549700000000
), ranked AS (
  SELECT l.lid, r.sequence AS rs, r.clk AS rc, r.value AS rv,
         rank() OVER (PARTITION BY l.lid ORDER BY r.clk DESC) AS k
  FROM l JOIN r ON r.ns = l.symbol AND r.chunk IN (l.chunk - 1, l.chunk) AND r.clk <= l.clk
)
SELECT l.event_time, l.symbol AS normalized_symbol, l.symbol AS left_symbol,
       CASE WHEN epoch_us(l.event_time) < 1772548200000000 THEN 'calm' ELSE 'high' END AS regime,
       l.metric, l.sequence AS left_sequence, ranked.rs AS right_sequence,
       l.clk AS left_reception_time_micro, ranked.rc AS right_reception_time_micro,
       l.value AS left_value, ranked.rv AS right_value
FROM l LEFT JOIN ranked ON ranked.lid = l.lid AND ranked.k = 1
