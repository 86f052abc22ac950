-- with: mismatch_by_episode
-- Mismatch and flip rates while the right lag compresses or stretches.
SELECT regime, run_sign, count(*) AS pairs,
       count(*) FILTER (WHERE is_mismatch = 1) AS mismatches,
       CASE WHEN count(is_mismatch) > 0
            THEN (count(*) FILTER (WHERE is_mismatch = 1))::DOUBLE / count(is_mismatch) END AS mismatch_rate,
       avg(sign_flip)::DOUBLE AS flip_rate,
       avg(run_length)::DOUBLE AS mean_run_length
FROM mismatch_by_episode GROUP BY regime, run_sign
