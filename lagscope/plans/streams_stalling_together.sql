-- with: extraction_stalls
-- Pairs of streams stalled in mostly the same seconds.
WITH s AS (
  SELECT DISTINCT exchange, symbol, metric, unnest(range(stall_start_micro // 1000000, stall_end_micro // 1000000 + 1)) AS sec
  FROM extraction_stalls
), n AS (SELECT exchange, symbol, metric, count(*) AS n FROM s GROUP BY ALL),
p AS (
  SELECT a.exchange AS exchange_a, a.symbol AS symbol_a, a.metric AS metric_a,
         b.exchange AS exchange_b, b.symbol AS symbol_b, b.metric AS metric_b, count(*) AS shared_seconds
  FROM s a JOIN s b ON a.sec = b.sec AND (a.exchange, a.symbol, a.metric) < (b.exchange, b.symbol, b.metric)
  GROUP BY ALL
), e AS (
  SELECT p.*, x.n + y.n - shared_seconds AS either_seconds
  FROM p JOIN n x ON (x.exchange, x.symbol, x.metric) = (exchange_a, symbol_a, metric_a)
         JOIN n y ON (y.exchange, y.symbol, y.metric) = (exchange_b, symbol_b, metric_b)
)
SELECT *, shared_seconds / either_seconds AS similarity FROM e WHERE shared_seconds / either_seconds >= 0.5
