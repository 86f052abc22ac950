-- with: pairs_by_reception, pairs_by_extraction
-- Left messages present and matched in each clock's pairing, per symbol and regime.
WITH re AS (
  SELECT normalized_symbol, regime, metric, left_symbol, left_sequence,
         max(CASE WHEN right_reception_time_micro IS NOT NULL THEN 1 ELSE 0 END) AS m
  FROM pairs_by_reception WHERE left_sequence IS NOT NULL
  GROUP BY normalized_symbol, regime, metric, left_symbol, left_sequence
), ext AS (
  SELECT normalized_symbol, regime, metric, left_symbol, left_sequence,
         max(CASE WHEN right_extraction_time_micro IS NOT NULL THEN 1 ELSE 0 END) AS m
  FROM pairs_by_extraction WHERE left_sequence IS NOT NULL
  GROUP BY normalized_symbol, regime, metric, left_symbol, left_sequence
), k AS (
  SELECT normalized_symbol, regime, metric, left_symbol, left_sequence FROM re
  UNION
  SELECT normalized_symbol, regime, metric, left_symbol, left_sequence FROM ext
)
SELECT k.left_symbol, k.regime,
       count(*) AS keys,
       count(*) FILTER (WHERE re.m IS NOT NULL AND ext.m IS NOT NULL) AS both_sides,
       count(*) FILTER (WHERE re.m IS NOT NULL AND ext.m IS NULL) AS reception_only,
       count(*) FILTER (WHERE re.m IS NULL AND ext.m IS NOT NULL) AS extraction_only,
       count(*) FILTER (WHERE re.m = 1) AS matched_re,
       count(*) FILTER (WHERE ext.m = 1) AS matched_ext
FROM k
LEFT JOIN re USING (normalized_symbol, regime, metric, left_symbol, left_sequence)
LEFT JOIN ext USING (normalized_symbol, regime, metric, left_symbol, left_sequence)
GROUP BY k.left_symbol, k.regime
