-- Markets traded on one venue only or on both, after symbol normalization.
WITH l AS (SELECT symbol AS normalized_symbol, count(*) AS n FROM binance_ticks GROUP BY 1),
     r AS (SELECT replace(symbol, '-', '') AS normalized_symbol, count(*) AS n FROM kucoin_ticks GROUP BY 1)
SELECT coalesce(l.normalized_symbol, r.normalized_symbol) AS normalized_symbol,
       coalesce(l.n, 0) AS left_rows, coalesce(r.n, 0) AS right_rows,
       coalesce(l.n, 0) > 0 AND coalesce(r.n, 0) > 0 AS on_both
FROM l FULL OUTER JOIN r ON l.normalized_symbol = r.normalized_symbol
