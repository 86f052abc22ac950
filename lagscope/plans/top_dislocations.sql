-- with: dislocation
-- Per left symbol, the twenty pairs with the largest pairing error.
WITH r AS (
  SELECT *, row_number() OVER (
    PARTITION BY left_symbol
    ORDER BY abs(error_bps) DESC, error_bps DESC, left_reception_time_micro ASC, left_sequence ASC NULLS LAST,
             event_time, regime, mid_price_dislocation_bps_re NULLS LAST, mid_price_dislocation_bps_ext NULLS LAST,
             is_mismatch NULLS LAST) AS rank
  FROM dislocation WHERE error_bps IS NOT NULL
)
SELECT left_symbol, rank::BIGINT AS rank, event_time, regime, left_sequence, left_reception_time_micro,
       error_bps, mid_price_dislocation_bps_re, mid_price_dislocation_bps_ext, is_mismatch
FROM r WHERE rank <= 20
