-- with: clock_comparison
-- Consecutive left messages whose right match changes, per market and minute, on each clock.
WITH c AS (
  -- The k-th copy by reception is the k-th by extraction; a message's other combinations are left out.
  SELECT *, dense_rank() OVER (PARTITION BY left_symbol, regime, metric, left_sequence
                               ORDER BY left_reception_time_micro NULLS FIRST) AS k_re,
            dense_rank() OVER (PARTITION BY left_symbol, regime, metric, left_sequence
                               ORDER BY left_extraction_time_micro NULLS FIRST) AS k_ext
  FROM clock_comparison
), d AS (
  SELECT DISTINCT left_symbol, event_time, left_reception_time_micro, left_sequence, left_extraction_time_micro,
                  right_sequence_re, right_sequence_ext
  FROM c WHERE k_re = k_ext
), o AS (
  SELECT left_symbol, epoch_us(event_time) // 60000000 AS minute_no,
         right_sequence_re, right_sequence_ext,
         row_number() OVER w AS pos,
         lag(right_sequence_re) OVER w AS p_re,
         lag(right_sequence_ext) OVER w AS p_ext
  FROM d
  WINDOW w AS (PARTITION BY left_symbol, epoch_us(event_time) // 60000000
               ORDER BY left_reception_time_micro NULLS FIRST, left_sequence NULLS FIRST,
                        left_extraction_time_micro NULLS FIRST, event_time,
                        right_sequence_re NULLS FIRST, right_sequence_ext NULLS FIRST)
), s AS (
  SELECT *, pos > 1 AND right_sequence_re IS DISTINCT FROM p_re AS sw_re,
            pos > 1 AND right_sequence_ext IS DISTINCT FROM p_ext AS sw_ext
  FROM o
)
SELECT left_symbol, make_timestamp(minute_no * 60000000) AS minute,
       count(*) AS left_messages,
       count(*) FILTER (WHERE sw_re) AS switches_re,
       count(*) FILTER (WHERE sw_ext) AS switches_ext,
       count(*) FILTER (WHERE sw_re AND sw_ext) AS switches_both
FROM s GROUP BY 1, 2
