-- Median reception and extraction gaps over valid transitions per right-venue stream and regime.
WITH hour_rows AS (
  SELECT exchange, symbol, metric, event_time, reception_time_micro, extraction_time_micro,
         sequence, is_first_update_after_resume, value,
         epoch_us(event_time) // 60000000 AS minute_no,
         epoch_us(event_time) AS t_us
  FROM kucoin_ticks
  WHERE extraction_time_micro IS NOT NULL
    AND epoch_us(event_time) >= 1772546400000000
    AND epoch_us(event_time) < 1772550000000000
), with_prev AS (
  SELECT *,
    row_number() OVER w AS pos,
    lag(reception_time_micro) OVER w AS p_rec,
    lag(extraction_time_micro) OVER w AS p_ext,
    lag(sequence) OVER w AS p_seq
  FROM hour_rows
  WINDOW w AS (PARTITION BY exchange, symbol, metric, minute_no
               ORDER BY reception_time_micro, extraction_time_micro, sequence NULLS FIRST,
                        event_time, is_first_update_after_resume NULLS FIRST, value NULLS FIRST)
), valid AS (
  SELECT symbol, metric,
         CASE WHEN t_us < 1772548200000000 THEN 'calm' ELSE 'high' END AS regime,
         reception_time_micro - p_rec AS rec_gap,
         extraction_time_micro - p_ext AS ext_gap
  FROM with_prev
  WHERE coalesce(is_first_update_after_resume, 0) <> 1
    AND pos > 1 AND p_seq IS NOT NULL
    AND (sequence IS NULL OR sequence = p_seq + 1)
)
SELECT symbol, metric, regime,
       quantile_disc(rec_gap, 0.5)::DOUBLE AS q_d_arrival_p50,
       quantile_disc(ext_gap, 0.5)::DOUBLE AS q_d_extraction_p50,
       count(*) AS n_valid
FROM valid
GROUP BY symbol, metric, regime
