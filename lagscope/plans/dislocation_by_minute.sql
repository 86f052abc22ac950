-- with: dislocation
-- Minute series of price gaps, mismatch and flip rates per left symbol.
SELECT left_symbol,
       make_timestamp((epoch_us(event_time) // 60000000) * 60000000) AS minute,
       count(*) AS pairs,
       avg(mid_price_dislocation_bps_re) AS mean_bps_re,
       avg(mid_price_dislocation_bps_ext) AS mean_bps_ext,
       avg(is_mismatch)::DOUBLE AS mismatch_rate,
       avg(sign_flip)::DOUBLE AS flip_rate
FROM dislocation GROUP BY 1, 2
