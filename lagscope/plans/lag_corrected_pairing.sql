-- Pairs that the extraction clock changes, with and without the usual lag of each symbol.
WITH raw AS (
  SELECT 'left' AS side, * FROM binance_ticks UNION ALL SELECT 'right', * FROM kucoin_ticks
), t AS (
  SELECT row_number() OVER () AS id, side, symbol, replace(symbol, '-', '') AS market, sequence, value,
         reception_time_micro AS re, extraction_time_micro AS ext, epoch_us(event_time) AS et,
         epoch_us(event_time) // 60000000 AS minute_no, (epoch_us(event_time) - 1772546400000000) // 30000000 AS chunk
  FROM raw
  WHERE metric = 'mid_price' AND epoch_us(event_time) >= 1772546400000000 AND epoch_us(event_time) < 1772549700000000
), usual AS (
  SELECT side, symbol, minute_no, quantile_disc(ext - re, 0.5) AS lag FROM t WHERE ext IS NOT NULL GROUP BY ALL
), c AS (
  SELECT t.*, ext - coalesce(lag, 0) AS corrected
  FROM t ASOF LEFT JOIN usual ON usual.side = t.side AND usual.symbol = t.symbol AND usual.minute_no < t.minute_no
), v AS (
  SELECT c.* EXCLUDE (re, ext, corrected), k.*
  FROM c, LATERAL (SELECT unnest([{'clock': 're', 'at': re, 'other': ext}, {'clock': 'ext', 'at': ext, 'other': re},
                                  {'clock': 'corrected', 'at': corrected, 'other': re}], recursive := true)) AS k
), p AS (
  SELECT l.id, l.symbol AS left_symbol, l.et, l.clock, r.value
  FROM (SELECT * FROM v WHERE side = 'left') l
  JOIN (SELECT *, unnest([chunk, chunk + 1]) AS seen_in FROM v WHERE side = 'right') r
    ON r.market = l.symbol AND r.clock = l.clock AND r.seen_in = l.chunk AND r.at <= l.at
  QUALIFY row_number() OVER (PARTITION BY l.id, l.clock
                             ORDER BY r.at DESC, r.sequence DESC NULLS LAST, r.other DESC NULLS LAST,
                                      r.value DESC NULLS LAST) = 1
), w AS (
  SELECT left_symbol, CASE WHEN et < 1772548200000000 THEN 'calm' ELSE 'high' END AS regime,
         max(value) FILTER (WHERE clock = 're') AS v_re, max(value) FILTER (WHERE clock = 'ext') AS v_ext,
         max(value) FILTER (WHERE clock = 'corrected') AS v_cor
  FROM p GROUP BY id, left_symbol, et
)
SELECT left_symbol, regime, count(*) AS compared,
       count(*) FILTER (WHERE v_ext <> v_re) AS mismatches_ext,
       count(*) FILTER (WHERE v_cor <> v_re) AS mismatches_corrected,
       count(*) FILTER (WHERE v_ext <> v_re AND v_cor = v_re) AS repaired,
       count(*) FILTER (WHERE v_cor <> v_re AND v_ext = v_re) AS spoiled
FROM w WHERE v_re IS NOT NULL AND v_ext IS NOT NULL AND v_cor IS NOT NULL
GROUP BY ALL
