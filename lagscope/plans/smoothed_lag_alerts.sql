-- with: left_stream_timing, right_stream_timing
-- Runs of messages whose lag is far above a mean of earlier lags that halves their weight every minute.
WITH t AS (
  SELECT *, row_number() OVER (PARTITION BY exchange, symbol, metric
                               ORDER BY reception_time_micro, extraction_time_micro, sequence NULLS FIRST,
                                        event_time, lag_micro) AS n
  FROM (SELECT * FROM left_stream_timing UNION ALL SELECT * FROM right_stream_timing)
), w AS (
  SELECT a.exchange, a.symbol, a.metric, a.n, b.lag_micro::DOUBLE AS x,
         pow(0.5, (a.reception_time_micro - b.reception_time_micro) / 60000000) AS w
  FROM t a JOIN t b ON a.exchange = b.exchange AND a.symbol = b.symbol AND a.metric = b.metric AND b.n < a.n
), m AS (
  SELECT exchange, symbol, metric, n, sum(w * x) / sum(w) AS usual FROM w GROUP BY ALL
), d AS (
  SELECT exchange, symbol, metric, n, usual,
         usual + greatest(4 * sqrt(sum(w * (x - usual) * (x - usual)) / sum(w)), 1000) AS lim
  FROM w JOIN m USING (exchange, symbol, metric, n) GROUP BY exchange, symbol, metric, n, usual
), h AS (
  SELECT t.*, usual, lim, coalesce(lag_micro > lim + 0.5, false) AS high
  FROM t LEFT JOIN d USING (exchange, symbol, metric, n)
), r AS (
  SELECT *, n - row_number() OVER (PARTITION BY exchange, symbol, metric ORDER BY n) AS run FROM h WHERE high
)
SELECT exchange, symbol, metric, min(reception_time_micro) AS alert_start_micro,
       max(reception_time_micro) AS alert_end_micro, count(*) AS messages, max(lag_micro) AS max_lag_micro,
       arg_min(usual, n) AS usual_lag_micro, arg_min(lim, n) AS limit_micro
FROM r GROUP BY exchange, symbol, metric, run
