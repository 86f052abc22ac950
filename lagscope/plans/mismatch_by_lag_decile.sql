-- with: dislocation
-- Mismatch and flip rates by decile of the lag difference, per symbol and regime.
WITH r AS (
  SELECT * FROM dislocation WHERE d_lag_micro IS NOT NULL
), q AS (
  SELECT left_symbol, regime,
         quantile_disc(d_lag_micro, 0.1) AS q1,
         quantile_disc(d_lag_micro, 0.2) AS q2,
         quantile_disc(d_lag_micro, 0.3) AS q3,
         quantile_disc(d_lag_micro, 0.4) AS q4,
         quantile_disc(d_lag_micro, 0.5) AS q5,
         quantile_disc(d_lag_micro, 0.6) AS q6,
         quantile_disc(d_lag_micro, 0.7) AS q7,
         quantile_disc(d_lag_micro, 0.8) AS q8,
         quantile_disc(d_lag_micro, 0.9) AS q9
  FROM r GROUP BY left_symbol, regime
), b AS (
  SELECT r.*, 1 + (d_lag_micro > q1)::INT + (d_lag_micro > q2)::INT + (d_lag_micro > q3)::INT + (d_lag_micro > q4)::INT + (d_lag_micro > q5)::INT + (d_lag_micro > q6)::INT + (d_lag_micro > q7)::INT + (d_lag_micro > q8)::INT + (d_lag_micro > q9)::INT AS bucket
  FROM r JOIN q USING (left_symbol, regime)
)
SELECT left_symbol, regime, bucket::BIGINT AS bucket, count(*) AS rows,
       avg(is_mismatch)::DOUBLE AS mismatch_rate, avg(sign_flip)::DOUBLE AS flip_rate,
       min(d_lag_micro) AS min_d_lag_micro, max(d_lag_micro) AS max_d_lag_micro
FROM b GROUP BY left_symbol, regime, bucket
