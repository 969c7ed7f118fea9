-- The trade frames.
-- uses: decoded_frames
SELECT frame_id, feed_id, raw, received_at FROM decoded_frames WHERE frame_type = 'trade'
