-- with: pairs_by_reception, pairs_by_extraction
-- Age of the matched right quote on each clock.
WITH a AS (
  SELECT 're' AS clock, left_symbol, regime, right_reception_time_micro AS r,
         left_reception_time_micro - right_reception_time_micro AS age
  FROM pairs_by_reception
  UNION ALL
  SELECT 'ext' AS clock, left_symbol, regime, right_extraction_time_micro AS r,
         left_extraction_time_micro - right_extraction_time_micro AS age
  FROM pairs_by_extraction
)
SELECT clock, left_symbol, regime, count(*) AS left_rows,
       count(*) FILTER (WHERE r IS NULL) AS unmatched,
       quantile_disc(age, 0.5)::DOUBLE AS median_age_micro,
       quantile_disc(age, 0.95)::DOUBLE AS p95_age_micro,
       max(age) AS max_age_micro
FROM a GROUP BY clock, left_symbol, regime
