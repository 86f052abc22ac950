-- Messages of a stream received more than once at different times.
SELECT exchange, symbol, metric, sequence, count(*) AS copies,
       count(DISTINCT reception_time_micro) AS distinct_receptions,
       min(reception_time_micro) AS first_reception_time_micro,
       max(reception_time_micro) AS last_reception_time_micro,
       coalesce(min(value) <> max(value), false) AS values_differ
FROM (SELECT * FROM binance_ticks UNION ALL SELECT * FROM kucoin_ticks)
WHERE sequence IS NOT NULL
GROUP BY exchange, symbol, metric, sequence
HAVING count(DISTINCT reception_time_micro) > 1
