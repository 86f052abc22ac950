-- with: pairs_by_reception
-- The reception pairs of the first pairing chunk, as a full run gives them.
SELECT * FROM pairs_by_reception
WHERE epoch_us(event_time) >= 1772546400000000 AND epoch_us(event_time) < 1772546430000000
