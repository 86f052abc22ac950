-- Minute price bars on each clock, joined on market and minute.
WITH p AS (
  SELECT exchange, symbol, sequence, value, reception_time_micro AS r, extraction_time_micro AS x
  FROM (SELECT * FROM binance_ticks UNION ALL SELECT * FROM kucoin_ticks)
  WHERE metric = 'mid_price' AND extraction_time_micro IS NOT NULL AND isfinite(value) AND value > 0
    AND epoch_us(event_time) >= 1772546400000000 AND epoch_us(event_time) < 1772550000000000
), re AS (
  SELECT exchange, symbol, r // 60000000 AS m, count(*) AS n, max(value) AS high, min(value) AS low,
         first(value ORDER BY r, sequence NULLS FIRST, value) AS open,
         first(value ORDER BY r DESC, sequence DESC NULLS LAST, value DESC) AS close,
         count(*) FILTER (WHERE x // 60000000 <> r // 60000000) AS moved
  FROM p GROUP BY ALL
), ext AS (
  SELECT exchange, symbol, x // 60000000 AS m, count(*) AS n, max(value) AS high, min(value) AS low,
         first(value ORDER BY x, sequence NULLS FIRST, value) AS open,
         first(value ORDER BY x DESC, sequence DESC NULLS LAST, value DESC) AS close
  FROM p GROUP BY ALL
)
SELECT exchange, symbol, make_timestamp(m * 60000000) AS minute,
       coalesce(re.n, 0) AS messages_re, re.open AS open_re, re.high AS high_re, re.low AS low_re, re.close AS close_re,
       coalesce(ext.n, 0) AS messages_ext, ext.open AS open_ext, ext.high AS high_ext, ext.low AS low_ext,
       ext.close AS close_ext, coalesce(moved, 0) AS moved_messages
FROM re FULL JOIN ext USING (exchange, symbol, m)
