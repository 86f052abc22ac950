-- with: lag_episodes, left_lag_episodes
-- Number of runs and transitions per venue, regime, direction and run length.
SELECT exchange, regime, run_sign, run_length, count(*) AS episodes,
       (count(*) * run_length)::BIGINT AS transitions
FROM (SELECT * FROM left_lag_episodes UNION ALL SELECT * FROM lag_episodes)
GROUP BY exchange, regime, run_sign, run_length
