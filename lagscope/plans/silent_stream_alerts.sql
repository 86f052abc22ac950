-- Silences of right-venue streams that last ten times their usual message gap or longer.
WITH m AS (
  SELECT DISTINCT exchange, symbol, metric, reception_time_micro AS ts FROM kucoin_ticks
  WHERE epoch_us(event_time) >= 1772546400000000 AND epoch_us(event_time) < 1772550000000000
), s AS (
  SELECT *, lead(ts) OVER (PARTITION BY exchange, symbol, metric ORDER BY ts) AS until,
         CASE WHEN ts < 1772548200000000 THEN 'calm' ELSE 'high' END AS regime
  FROM m
), l AS (
  SELECT DISTINCT symbol, metric, regime, 10 * q_d_arrival_p50 AS limit_micro FROM cadence_limits
  WHERE isfinite(q_d_arrival_p50) AND q_d_arrival_p50 > 0
)
SELECT exchange, symbol, metric, ts AS silence_start_micro, until AS silence_end_micro,
       coalesce(until, 1772550000000000) - ts AS silence_micro, limit_micro
FROM s JOIN l USING (symbol, metric, regime)
WHERE coalesce(until, 1772550000000000) - ts >= limit_micro
