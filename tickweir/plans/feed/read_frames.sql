-- The captured frames, with times in UTC.
SELECT frame_id, feed_id, raw, received_at AT TIME ZONE 'UTC' AS received_at
FROM feed_frames
