-- with: market_state_by_clock
-- Maximal runs of quotes that cross by more than their spreads, and whether the other clock has them too.
WITH e AS (
  SELECT *, abs(left_mid_price - right_mid_price) - (left_spread + right_spread) / 2 AS edge
  FROM market_state_by_clock
  WHERE isfinite(left_mid_price) AND left_mid_price > 0 AND isfinite(right_mid_price) AND right_mid_price > 0
    AND isfinite(left_spread) AND left_spread >= 0 AND isfinite(right_spread) AND right_spread >= 0
), d AS (
  SELECT clock, left_symbol, left_clock_micro AS c, left_sequence AS s, edge / left_mid_price AS share,
         CASE WHEN edge > 1e-9 * left_mid_price THEN CASE WHEN right_mid_price > left_mid_price THEN 1 ELSE -1 END
              ELSE 0 END AS direction
  FROM e
), starts AS (
  SELECT *, CASE WHEN direction <> 0 AND coalesce(lag(direction) OVER w, 0) <> direction THEN 1 ELSE 0 END AS new
  FROM d WINDOW w AS (PARTITION BY clock, left_symbol ORDER BY c, s NULLS FIRST, direction)
), numbered AS (
  SELECT *, sum(new) OVER (PARTITION BY clock, left_symbol ORDER BY c, s NULLS FIRST, direction
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
  FROM starts
)
SELECT n.clock, n.left_symbol, n.direction::BIGINT AS direction, min(n.c) AS start_micro, max(n.c) AS end_micro,
       count(*) AS quotes, max(n.share) AS max_edge_share,
       bool_or((n.left_symbol, n.direction, n.s, CASE n.clock WHEN 're' THEN 'ext' ELSE 're' END)
               IN (SELECT (left_symbol, direction, s, clock) FROM d WHERE direction <> 0 AND s IS NOT NULL)
               AND n.s IS NOT NULL) AS on_other_clock
FROM numbered n WHERE n.direction <> 0
GROUP BY n.clock, n.left_symbol, n.direction, n.run
