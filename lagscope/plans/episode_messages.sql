-- with: right_stream_timing
-- Runs are found as islands: while the sign stays the same, a row's place among
-- all rows of its stream-minute and its place among those of its sign grow together.
WITH steps AS (
  SELECT *,
    date_trunc('minute', event_time) AS minute_bucket,
    sign(d_micro)::BIGINT AS run_sign,
    row_number() OVER (stream_minute ORDER BY reception_time_micro, extraction_time_micro,
                       sequence NULLS FIRST, event_time, sign(d_micro)) AS place
  FROM right_stream_timing
  WHERE d_status = 'valid' AND d_micro IS NOT NULL
  WINDOW stream_minute AS (PARTITION BY exchange, symbol, metric, date_trunc('minute', event_time))
), islands AS (
  SELECT *, place - row_number() OVER (
    PARTITION BY exchange, symbol, metric, minute_bucket, run_sign ORDER BY place) AS island
  FROM steps
  WHERE run_sign <> 0
), runs AS (
  SELECT exchange, symbol, metric, minute_bucket, run_sign, island,
         row_number() OVER (PARTITION BY exchange, symbol, metric, minute_bucket ORDER BY min(place)) AS run_id
  FROM islands
  GROUP BY exchange, symbol, metric, minute_bucket, run_sign, island
)
SELECT exchange, symbol, metric, regime, minute_bucket, event_time, run_sign, run_id,
       if(run_sign > 0, 'stretching', 'compression') AS run_type,
       reception_time_micro, extraction_time_micro, sequence, d_micro,
       abs(d_micro) AS episode_size_micro
FROM islands
JOIN runs USING (exchange, symbol, metric, minute_bucket, run_sign, island)
