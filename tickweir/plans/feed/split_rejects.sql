-- The lost frames and elements.
-- uses: decoded_frames, trade_elements
SELECT frame_id, NULL::INT AS pos, if(corrupt, 'bad_json', 'no_data') AS reason
FROM decoded_frames WHERE corrupt OR (frame_type = 'trade' AND data IS NULL)
UNION ALL
SELECT frame_id, pos, fault FROM trade_elements WHERE fault IS NOT NULL
