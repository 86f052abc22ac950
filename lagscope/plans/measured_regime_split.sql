-- with: left_stream_timing, right_stream_timing
-- The event time that best separates smaller from greater lags of a stream, over all pairs before and after.
WITH t AS (
  SELECT exchange, symbol, metric, event_time, lag_micro AS x
  FROM (SELECT * FROM left_stream_timing UNION ALL SELECT * FROM right_stream_timing)
), moments AS (
  -- Moving the messages of one time from after a split to before it changes the score by this much.
  SELECT a.exchange, a.symbol, a.metric, a.event_time AS moment, sum(sign(b.x - a.x)) AS change
  FROM t a JOIN t b ON a.exchange = b.exchange AND a.symbol = b.symbol AND a.metric = b.metric
                   AND a.event_time <> b.event_time
  GROUP BY ALL
), scores AS (
  SELECT exchange, symbol, metric, moment AS cut,
         sum(change) OVER (PARTITION BY exchange, symbol, metric ORDER BY moment
                           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS score
  FROM moments
), best AS (
  SELECT * FROM scores WHERE score <> 0
  QUALIFY row_number() OVER (PARTITION BY exchange, symbol, metric ORDER BY abs(score) DESC, cut) = 1
)
SELECT exchange, symbol, metric, cut AS split_time,
       count(*) FILTER (event_time < cut) AS rows_before, count(*) FILTER (event_time >= cut) AS rows_after,
       any_value(score) / (count(*) FILTER (event_time < cut) * count(*) FILTER (event_time >= cut)) AS lag_shift,
       (quantile_disc(x, 0.5) FILTER (event_time < cut))::DOUBLE AS median_before_micro,
       (quantile_disc(x, 0.5) FILTER (event_time >= cut))::DOUBLE AS median_after_micro
FROM t JOIN best USING (exchange, symbol, metric) GROUP BY exchange, symbol, metric, cut
