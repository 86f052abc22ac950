-- with: left_stream_timing, right_stream_timing
-- Sequence-gap and reconnect transitions of both venues.
SELECT * FROM (SELECT * FROM left_stream_timing UNION ALL SELECT * FROM right_stream_timing)
WHERE d_status IN ('sequence_gap', 'first_after_resume')
