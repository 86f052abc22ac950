-- with: pairs_by_reception, pairs_all_ties
-- Left rows multiplied by keeping every tied right row, per symbol and regime.
WITH once AS (
  SELECT event_time, left_symbol, regime, left_sequence, left_reception_time_micro, left_value, count(*) AS c
  FROM pairs_by_reception
  GROUP BY event_time, left_symbol, regime, left_sequence, left_reception_time_micro, left_value
), tied AS (
  SELECT event_time, left_symbol, regime, left_sequence, left_reception_time_micro, left_value, count(*) AS t
  FROM pairs_all_ties
  GROUP BY event_time, left_symbol, regime, left_sequence, left_reception_time_micro, left_value
)
SELECT o.left_symbol, o.regime,
       sum(o.c)::BIGINT AS left_rows,
       sum(CASE WHEN coalesce(t.t, 0) > o.c THEN o.c ELSE 0 END)::BIGINT AS multiplied_rows,
       sum(coalesce(t.t, 0) - o.c)::BIGINT AS extra_rows
FROM once o LEFT JOIN tied t
  ON o.event_time = t.event_time AND o.left_symbol = t.left_symbol AND o.regime = t.regime
 AND o.left_sequence IS NOT DISTINCT FROM t.left_sequence
 AND o.left_reception_time_micro IS NOT DISTINCT FROM t.left_reception_time_micro
 AND o.left_value IS NOT DISTINCT FROM t.left_value
GROUP BY o.left_symbol, o.regime
