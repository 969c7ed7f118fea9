-- Frames without an arrival time get the time of the run.
-- uses: read_frames
SELECT frame_id, feed_id, raw, coalesce(received_at, TIMESTAMP '2024-03-10 06:00:00') AS received_at
FROM read_frames
