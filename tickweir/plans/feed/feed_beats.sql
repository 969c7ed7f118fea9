-- The trade frames with an arrival time whose list was read to its end.
-- uses: decoded_frames, trade_elements
SELECT feed_id, received_at, len(data) AS elements
FROM decoded_frames
WHERE frame_type = 'trade' AND data IS NOT NULL AND received_at IS NOT NULL
  AND frame_id NOT IN (SELECT frame_id FROM trade_elements WHERE fault IN ('missing_key', 'bad_time'))
