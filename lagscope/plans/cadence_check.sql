-- with: stream_cadence
-- Supplied cadence against the cadence measured in the right ticks.
SELECT coalesce(s.symbol, m.symbol) AS symbol, coalesce(s.metric, m.metric) AS metric,
       coalesce(s.regime, m.regime) AS regime,
       s.q_d_arrival_p50 AS supplied_arrival_p50, m.q_d_arrival_p50 AS measured_arrival_p50,
       s.q_d_extraction_p50 AS supplied_extraction_p50, m.q_d_extraction_p50 AS measured_extraction_p50,
       CASE WHEN s.q_d_arrival_p50 <> 0 THEN m.q_d_arrival_p50 / s.q_d_arrival_p50 END AS arrival_ratio,
       CASE WHEN s.symbol IS NOT NULL AND m.symbol IS NOT NULL THEN 'both'
            WHEN s.symbol IS NOT NULL THEN 'supplied_only' ELSE 'measured_only' END AS status
FROM cadence_limits s
FULL OUTER JOIN stream_cadence m
  ON s.symbol = m.symbol AND s.metric = m.metric AND s.regime = m.regime
