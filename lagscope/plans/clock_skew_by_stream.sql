-- with: clean_tick_store
-- Drift and floor of each stream's lag, and the delay above the floor.
WITH p AS (
  SELECT exchange, symbol, metric, reception_time_micro - 1772546400000000 AS x,
         extraction_time_micro - reception_time_micro AS y
  FROM clean_tick_store
  WHERE extraction_time_micro IS NOT NULL
    AND epoch_us(event_time) >= 1772546400000000 AND epoch_us(event_time) < 1772550000000000
), m AS (
  SELECT exchange, symbol, metric, count(*) AS messages, avg(x) AS mx, min(x) AS x_first, min(y) AS y_least
  FROM p GROUP BY ALL
), low AS (
  -- Only a point lower than all before it, or than all after it, can carry the floor.
  SELECT exchange, symbol, metric, x, y FROM p
  QUALIFY y <= min(y) OVER (PARTITION BY exchange, symbol, metric ORDER BY x)
       OR y <= min(y) OVER (PARTITION BY exchange, symbol, metric ORDER BY x DESC)
), e AS (
  -- Of all lines from a point before the mean time to one after it, the floor is the lowest there.
  SELECT a.exchange, a.symbol, a.metric,
         arg_min({'x0': a.x, 'y0': a.y, 'slope': (b.y - a.y) / (b.x - a.x)},
                 a.y + (b.y - a.y) / (b.x - a.x) * (mx - a.x)) AS line
  FROM low a JOIN m USING (exchange, symbol, metric)
             JOIN low b ON (b.exchange, b.symbol, b.metric) = (a.exchange, a.symbol, a.metric)
  WHERE a.x <= mx AND b.x > mx
  GROUP BY ALL
), f AS (
  SELECT m.*, coalesce(line.x0, x_first) AS x0, coalesce(line.y0, y_least) AS y0, coalesce(line.slope, 0) AS slope
  FROM m LEFT JOIN e USING (exchange, symbol, metric)
), d AS (
  SELECT exchange, symbol, metric, messages, slope, y0 + slope * (x_first - x0) AS floor_y,
         y - (y0 + slope * (x - x0)) AS delay
  FROM p JOIN f USING (exchange, symbol, metric)
), q AS (
  SELECT exchange, symbol, metric, messages, slope, floor_y,
         quantile_disc(delay, 0.5) AS q50, quantile_disc(delay, 0.95) AS q95
  FROM d GROUP BY ALL
)
SELECT exchange, symbol, metric, messages, 1000000 * slope AS drift_ppm,
       CASE WHEN abs(floor_y) < 0.001 THEN 0 ELSE floor_y END AS floor_micro,
       CASE WHEN abs(q50) < 0.001 THEN 0 ELSE q50 END AS median_delay_micro,
       CASE WHEN abs(q95) < 0.001 THEN 0 ELSE q95 END AS p95_delay_micro
FROM q
