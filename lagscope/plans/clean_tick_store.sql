-- Every message once, as first received, with the number of its copies.
WITH t AS (
  SELECT *, CASE WHEN sequence IS NULL THEN (event_time, reception_time_micro, extraction_time_micro,
                                             is_first_update_after_resume) END AS delivery
  FROM (SELECT * FROM binance_ticks UNION ALL SELECT * FROM kucoin_ticks)
), r AS (
  SELECT *, row_number() OVER (w ORDER BY reception_time_micro, extraction_time_micro NULLS LAST, event_time,
                                          is_first_update_after_resume DESC NULLS LAST) AS k,
         count(*) OVER w AS copies
  FROM t WINDOW w AS (PARTITION BY exchange, symbol, metric, sequence, value, delivery)
)
SELECT event_time AT TIME ZONE 'UTC' AS event_time, exchange, symbol, metric, value, sequence,
       reception_time_micro, extraction_time_micro, is_first_update_after_resume, copies
FROM r WHERE k = 1
