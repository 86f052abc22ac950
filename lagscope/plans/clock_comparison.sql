-- with: pairs_by_reception, pairs_by_extraction
-- Both pairings per left message: distinct keys, then a left join to each pairing.
WITH keys AS (
  SELECT normalized_symbol, regime, metric, left_symbol, left_sequence FROM pairs_by_reception
  WHERE left_sequence IS NOT NULL
  UNION
  SELECT normalized_symbol, regime, metric, left_symbol, left_sequence FROM pairs_by_extraction
  WHERE left_sequence IS NOT NULL
)
SELECT coalesce(re.event_time, ext.event_time) AS event_time,
       k.normalized_symbol, k.regime, k.metric, k.left_symbol, k.left_sequence,
       re.left_reception_time_micro, ext.left_extraction_time_micro,
       re.left_value AS left_value_re, ext.left_value AS left_value_ext,
       re.right_reception_time_micro, ext.right_extraction_time_micro,
       re.right_value AS right_value_re, ext.right_value AS right_value_ext,
       re.right_sequence AS right_sequence_re, ext.right_sequence AS right_sequence_ext
FROM keys k
LEFT JOIN pairs_by_reception re
  ON re.normalized_symbol = k.normalized_symbol AND re.regime = k.regime AND re.metric = k.metric
 AND re.left_symbol = k.left_symbol AND re.left_sequence = k.left_sequence
LEFT JOIN pairs_by_extraction ext
  ON ext.normalized_symbol = k.normalized_symbol AND ext.regime = k.regime AND ext.metric = k.metric
 AND ext.left_symbol = k.left_symbol AND ext.left_sequence = k.left_sequence
