-- Each frame classified.
-- uses: decoded_frames
SELECT frame_id, received_at, corrupt, frame_type,
       frame_type IS NOT DISTINCT FROM 'trade' AS is_trade, len(data)::INT AS elements
FROM decoded_frames
