-- with: right_stream_timing, left_stream_timing, episode_messages, lag_episodes, stream_metrics, persistent_run_quantiles, pairs_by_reception, pairs_by_extraction, clock_comparison, relative_timing, relative_deciles, dislocation, mismatch_by_episode
-- Row count of every table the full analysis stores.
SELECT 'right_stream_timing' AS table_name, count(*) AS rows FROM right_stream_timing
UNION ALL
SELECT 'left_stream_timing' AS table_name, count(*) AS rows FROM left_stream_timing
UNION ALL
SELECT 'episode_messages' AS table_name, count(*) AS rows FROM episode_messages
UNION ALL
SELECT 'lag_episodes' AS table_name, count(*) AS rows FROM lag_episodes
UNION ALL
SELECT 'stream_metrics' AS table_name, count(*) AS rows FROM stream_metrics
UNION ALL
SELECT 'persistent_run_quantiles' AS table_name, count(*) AS rows FROM persistent_run_quantiles
UNION ALL
SELECT 'pairs_by_reception' AS table_name, count(*) AS rows FROM pairs_by_reception
UNION ALL
SELECT 'pairs_by_extraction' AS table_name, count(*) AS rows FROM pairs_by_extraction
UNION ALL
SELECT 'clock_comparison' AS table_name, count(*) AS rows FROM clock_comparison
UNION ALL
SELECT 'relative_timing' AS table_name, count(*) AS rows FROM relative_timing
UNION ALL
SELECT 'relative_deciles' AS table_name, count(*) AS rows FROM relative_deciles
UNION ALL
SELECT 'dislocation' AS table_name, count(*) AS rows FROM dislocation
UNION ALL
SELECT 'mismatch_by_episode' AS table_name, count(*) AS rows FROM mismatch_by_episode
