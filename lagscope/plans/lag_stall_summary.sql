-- with: extraction_stalls
-- Number, length and depth of extraction stalls per stream and regime.
SELECT exchange, symbol, metric,
       CASE WHEN stall_start_micro < 1772548200000000 THEN 'calm' ELSE 'high' END AS regime,
       count(*) AS stalls,
       sum(rows)::BIGINT AS stalled_messages,
       sum(stall_end_micro - stall_start_micro)::BIGINT AS total_stall_micro,
       max(stall_end_micro - stall_start_micro) AS longest_stall_micro,
       max(max_lag_micro) AS max_lag_micro
FROM extraction_stalls
GROUP BY 1, 2, 3, 4
