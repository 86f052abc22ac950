-- with: relative_timing, clock_comparison
-- Hourly deciles of the lag differences; each relative row counts once per equal comparison row.
WITH counted AS (
  SELECT r.*
  FROM relative_timing r
  LEFT JOIN clock_comparison m
    ON r.left_symbol = m.left_symbol AND r.regime = m.regime AND r.metric = m.metric
   AND r.left_reception_time_micro = m.left_reception_time_micro
   AND r.left_extraction_time_micro = m.left_extraction_time_micro
)
SELECT make_timestamp((epoch_us(event_time) // 3600000000) * 3600000000) AS event_time,
       left_symbol, metric, regime,
       quantile_disc(d_lag_micro, 0.1)::DOUBLE AS d_lag_micro_d1,
       quantile_disc(d_lag_micro, 0.2)::DOUBLE AS d_lag_micro_d2,
       quantile_disc(d_lag_micro, 0.3)::DOUBLE AS d_lag_micro_d3,
       quantile_disc(d_lag_micro, 0.4)::DOUBLE AS d_lag_micro_d4,
       quantile_disc(d_lag_micro, 0.5)::DOUBLE AS d_lag_micro_d5,
       quantile_disc(d_lag_micro, 0.6)::DOUBLE AS d_lag_micro_d6,
       quantile_disc(d_lag_micro, 0.7)::DOUBLE AS d_lag_micro_d7,
       quantile_disc(d_lag_micro, 0.8)::DOUBLE AS d_lag_micro_d8,
       quantile_disc(d_lag_micro, 0.9)::DOUBLE AS d_lag_micro_d9,
       quantile_disc(d_d_micro, 0.1)::DOUBLE AS d_d_micro_d1,
       quantile_disc(d_d_micro, 0.2)::DOUBLE AS d_d_micro_d2,
       quantile_disc(d_d_micro, 0.3)::DOUBLE AS d_d_micro_d3,
       quantile_disc(d_d_micro, 0.4)::DOUBLE AS d_d_micro_d4,
       quantile_disc(d_d_micro, 0.5)::DOUBLE AS d_d_micro_d5,
       quantile_disc(d_d_micro, 0.6)::DOUBLE AS d_d_micro_d6,
       quantile_disc(d_d_micro, 0.7)::DOUBLE AS d_d_micro_d7,
       quantile_disc(d_d_micro, 0.8)::DOUBLE AS d_d_micro_d8,
       quantile_disc(d_d_micro, 0.9)::DOUBLE AS d_d_micro_d9
FROM counted
GROUP BY 1, 2, 3, 4
