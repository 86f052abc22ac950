-- with: clock_comparison
-- How often and how much the pairing clock changes the matched right price.
WITH r AS (
  SELECT left_symbol, regime,
         right_value_re IS NOT NULL AND right_value_ext IS NOT NULL AS both_known,
         left_value_re > 0 AND left_value_ext > 0 AND right_value_re > 0 AND right_value_ext > 0 AS pos,
         right_value_re, right_value_ext, left_value_re, left_value_ext
  FROM clock_comparison
), s AS (
  SELECT *,
         CASE WHEN both_known AND pos THEN log10(left_value_re / right_value_re) * log10(left_value_ext / right_value_ext) <= 0 END AS flip,
         CASE WHEN both_known AND pos THEN abs(10000 * log10(right_value_re / right_value_ext)) END AS err
  FROM r
)
SELECT left_symbol, regime, count(*) AS pairs,
       count(*) FILTER (WHERE both_known) AS matched_both,
       count(*) FILTER (WHERE both_known AND right_value_re <> right_value_ext) AS mismatches,
       CASE WHEN count(*) FILTER (WHERE both_known) > 0
            THEN (count(*) FILTER (WHERE both_known AND right_value_re <> right_value_ext))::DOUBLE
                 / count(*) FILTER (WHERE both_known) END AS mismatch_rate,
       count(*) FILTER (WHERE flip) AS sign_flips,
       CASE WHEN count(*) FILTER (WHERE both_known AND pos) > 0
            THEN (count(*) FILTER (WHERE flip))::DOUBLE / count(*) FILTER (WHERE both_known AND pos) END AS flip_rate,
       avg(err) AS mean_abs_error_bps,
       quantile_disc(err, 0.95)::DOUBLE AS p95_abs_error_bps
FROM s GROUP BY left_symbol, regime
