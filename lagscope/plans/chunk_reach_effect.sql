-- with: pairs_by_reception, pairs_unbounded_asof
-- Chunked against unbounded reception-clock matches, left rows paired one to one.
WITH c AS (
  SELECT *, row_number() OVER (
    PARTITION BY left_symbol, left_sequence, left_reception_time_micro, left_value
    ORDER BY event_time, right_reception_time_micro NULLS FIRST, right_sequence NULLS FIRST,
             right_value NULLS FIRST) AS k
  FROM pairs_by_reception
), u AS (
  SELECT *, row_number() OVER (
    PARTITION BY left_symbol, left_sequence, left_reception_time_micro, left_value
    ORDER BY event_time, right_reception_time_micro NULLS FIRST, right_sequence NULLS FIRST,
             right_value NULLS FIRST) AS k
  FROM pairs_unbounded_asof
), j AS (
  SELECT c.left_symbol, c.regime,
         c.right_reception_time_micro IS NOT DISTINCT FROM u.right_reception_time_micro
           AND c.right_sequence IS NOT DISTINCT FROM u.right_sequence AS same,
         c.right_reception_time_micro IS NULL AND u.right_reception_time_micro IS NOT NULL AS lost
  FROM c LEFT JOIN u
    ON c.left_symbol IS NOT DISTINCT FROM u.left_symbol
   AND c.left_sequence IS NOT DISTINCT FROM u.left_sequence
   AND c.left_reception_time_micro IS NOT DISTINCT FROM u.left_reception_time_micro
   AND c.left_value IS NOT DISTINCT FROM u.left_value
   AND c.k = u.k
)
SELECT left_symbol, regime, count(*) AS left_rows,
       count(*) FILTER (WHERE same) AS same_match,
       count(*) FILTER (WHERE lost) AS unmatched_chunked_only,
       count(*) FILTER (WHERE NOT same AND NOT lost) AS different_match
FROM j GROUP BY left_symbol, regime
