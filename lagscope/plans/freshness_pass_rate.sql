-- with: clock_comparison, relative_timing
-- Share of cadence candidates that pass both freshness limits.
WITH c AS (
  SELECT m.left_symbol, m.regime,
         coalesce(10 * q.q_d_arrival_p50 > abs(m.left_reception_time_micro - m.right_reception_time_micro)
              AND 10 * q.q_d_extraction_p50 > abs(m.left_extraction_time_micro - m.right_extraction_time_micro),
                  false) AS fresh
  FROM clock_comparison m
  JOIN relative_timing r
    ON r.left_symbol = m.left_symbol AND r.regime = m.regime AND r.metric = m.metric
   AND r.left_reception_time_micro = m.left_reception_time_micro
   AND r.left_extraction_time_micro = m.left_extraction_time_micro
  JOIN cadence_limits q
    ON q.metric = m.metric AND q.regime = m.regime AND replace(q.symbol, '-', '') = m.left_symbol
  WHERE m.right_value_re IS NOT NULL AND m.right_value_ext IS NOT NULL AND q.q_d_arrival_p50 IS NOT NULL
)
SELECT left_symbol, regime, count(*) AS candidates, count(*) FILTER (WHERE fresh) AS fresh,
       (count(*) FILTER (WHERE fresh))::DOUBLE / count(*) AS fresh_share
FROM c GROUP BY left_symbol, regime
