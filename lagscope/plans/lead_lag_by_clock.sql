-- Correlation of the venues' 100 ms returns at offsets of up to one second, on each clock.
WITH ticks AS (
  SELECT 'left' AS venue, symbol AS market, * FROM binance_ticks
  UNION ALL SELECT 'right', replace(symbol, '-', ''), * FROM kucoin_ticks
), v AS (
  SELECT *, 're' AS clock, reception_time_micro AS clk FROM ticks
  UNION ALL SELECT *, 'ext', extraction_time_micro FROM ticks
), priced AS (
  SELECT clock, venue, market, sequence, value, clk FROM v
  WHERE metric = 'mid_price' AND isfinite(value) AND value > 0 AND clk IS NOT NULL
    AND epoch_us(event_time) >= 1772546400000000 AND epoch_us(event_time) < 1772549700000000
), slots AS (
  SELECT clock, venue, market, greatest(ceil((clk - 1772546400000000) / 100000)::BIGINT, 0) AS k, value
  FROM priced
  QUALIFY row_number() OVER (PARTITION BY clock, venue, market, k
                             ORDER BY clk DESC, sequence DESC NULLS LAST, value DESC) = 1
), grid AS (
  SELECT clock, venue, market, g.k FROM (SELECT DISTINCT clock, venue, market FROM slots), range(33000) AS g(k)
), prices AS (
  SELECT clock, venue, market, k,
         last_value(value IGNORE NULLS) OVER (PARTITION BY clock, venue, market ORDER BY k) AS value
  FROM grid LEFT JOIN slots USING (clock, venue, market, k)
), returns AS MATERIALIZED (
  SELECT clock, venue, market, k, ln(value / lag(value) OVER (PARTITION BY clock, venue, market ORDER BY k)) AS ret
  FROM prices
), shifted AS MATERIALIZED (
  SELECT clock, market, CASE WHEN k < 18000 THEN 'calm' ELSE 'high' END AS regime, o.o AS o, k + o.o AS k, ret AS x
  FROM returns, range(-10, 11) AS o(o) WHERE venue = 'left' AND ret IS NOT NULL
), pairs AS (
  SELECT clock, market AS left_symbol, regime, o * 100 AS offset_ms, x, ret AS y
  FROM shifted JOIN (SELECT * FROM returns WHERE venue = 'right' AND ret IS NOT NULL) USING (clock, market, k)
)
SELECT clock, left_symbol, regime, offset_ms, count(*) AS points,
       CASE WHEN min(x) = max(x) OR min(y) = max(y) THEN NULL
            WHEN abs(corr(x, y)) < 1e-9 THEN 0 ELSE corr(x, y) END AS correlation
FROM pairs GROUP BY clock, left_symbol, regime, offset_ms
