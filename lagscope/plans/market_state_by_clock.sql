-- For each left mid price and clock, the latest row of the market per venue and metric, within chunk reach.
WITH ticks AS (
  SELECT 'left' AS venue, symbol AS market, * FROM binance_ticks
  UNION ALL SELECT 'right', replace(symbol, '-', ''), * FROM kucoin_ticks
), v AS (
  SELECT *, 're' AS clock, reception_time_micro AS clk, extraction_time_micro AS other FROM ticks
  UNION ALL SELECT *, 'ext', extraction_time_micro, reception_time_micro FROM ticks
), rows_in AS (
  SELECT *, (epoch_us(event_time) - 1772546400000000) // 30000000 AS chunk FROM v
  WHERE epoch_us(event_time) >= 1772546400000000 AND epoch_us(event_time) < 1772549700000000
), l AS (
  SELECT row_number() OVER () AS lid, * FROM rows_in WHERE venue = 'left' AND metric = 'mid_price'
), ranked AS (
  SELECT l.lid, r.venue || '_' || r.metric AS kind, r.clk AS rc, r.value AS rv,
         row_number() OVER (PARTITION BY l.lid, r.venue, r.metric
                            ORDER BY r.clk DESC, r.sequence DESC NULLS LAST, r.other DESC NULLS LAST,
                                     r.value DESC NULLS LAST) AS k
  FROM l JOIN rows_in r ON r.clock = l.clock AND r.market = l.market AND r.chunk IN (l.chunk - 1, l.chunk)
                       AND r.clk <= l.clk AND NOT (r.venue = 'left' AND r.metric = 'mid_price')
), found AS (
  SELECT lid, min(rc) AS oldest,
         max(rv) FILTER (kind = 'left_spread') AS left_spread,
         max(rv) FILTER (kind = 'left_imbalance') AS left_imbalance,
         max(rv) FILTER (kind = 'right_mid_price') AS right_mid_price,
         max(rv) FILTER (kind = 'right_spread') AS right_spread,
         max(rv) FILTER (kind = 'right_imbalance') AS right_imbalance
  FROM ranked WHERE k = 1 GROUP BY lid
)
SELECT l.clock, l.event_time AT TIME ZONE 'UTC' AS event_time, l.market AS left_symbol,
       CASE WHEN epoch_us(l.event_time) < 1772548200000000 THEN 'calm' ELSE 'high' END AS regime,
       l.sequence AS left_sequence, l.clk AS left_clock_micro, l.value AS left_mid_price,
       left_spread, left_imbalance, right_mid_price, right_spread, right_imbalance,
       l.clk - oldest AS oldest_age_micro
FROM l LEFT JOIN found USING (lid)
