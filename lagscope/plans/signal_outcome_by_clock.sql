-- with: pairs_by_reception, pairs_by_extraction
-- Move of the right price after each price gap, on each clock.
WITH s AS (
  SELECT 're' AS clock, left_symbol, regime, left_value, right_value, left_reception_time_micro AS ts
  FROM pairs_by_reception
  UNION ALL
  SELECT 'ext', left_symbol, regime, left_value, right_value, left_extraction_time_micro FROM pairs_by_extraction
), g AS (
  SELECT row_number() OVER () AS id, s.*, horizon_ms, ts + 1000 * horizon_ms AS until
  FROM s, (SELECT unnest([1000, 10000, 60000])::BIGINT AS horizon_ms)
  WHERE isfinite(left_value) AND isfinite(right_value) AND left_value > 0 AND right_value > 0
    AND left_value <> right_value AND ts + 1000 * horizon_ms < 1772549700000000
), r AS (
  SELECT replace(symbol, '-', '') AS market, value, sequence, c.clock, c.ts, c.other
  FROM kucoin_ticks, LATERAL (
    SELECT unnest([{'clock': 're', 'ts': reception_time_micro, 'other': extraction_time_micro},
                   {'clock': 'ext', 'ts': extraction_time_micro, 'other': reception_time_micro}]) AS c)
  WHERE metric = 'mid_price' AND isfinite(value) AND value > 0 AND c.ts IS NOT NULL
    AND epoch_us(event_time) >= 1772546400000000 AND epoch_us(event_time) < 1772549700000000
), last AS (
  -- One price per market, clock and time: the one that wins a tie.
  SELECT market, clock, ts, value FROM r
  QUALIFY row_number() OVER (PARTITION BY market, clock, ts
                             ORDER BY sequence DESC NULLS LAST, other DESC NULLS LAST, value DESC) = 1
), m AS (
  SELECT g.*, last.value AS later, CASE WHEN left_value > right_value THEN 1 ELSE -1 END AS side
  FROM g ASOF JOIN last ON last.market = left_symbol AND last.clock = g.clock AND last.ts <= until
), o AS (
  SELECT clock, left_symbol, regime, horizon_ms, count(*) AS signals,
         count(*) FILTER (WHERE sign(later - right_value) = side) AS closed,
         count(*) FILTER (WHERE sign(later - right_value) = -side) AS opened,
         count(*) FILTER (WHERE later = right_value) AS unmoved,
         avg(10000 * log10(later / right_value) * side) AS gain
  FROM m GROUP BY ALL
)
SELECT * EXCLUDE (gain), CASE WHEN abs(gain) < 1e-9 THEN 0 ELSE gain END AS mean_gain_bps FROM o
