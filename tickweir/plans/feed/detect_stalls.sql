-- The silences of more than 60 seconds after a feed's start-up or one of its beats.
-- uses: read_frames, feed_beats
WITH marks AS (
    SELECT feed_id, received_at AS last_seen FROM feed_beats
    UNION
    SELECT feed_id, min(received_at) FROM read_frames GROUP BY feed_id
), silences AS (
    SELECT *, lead(last_seen) OVER (PARTITION BY feed_id ORDER BY last_seen) AS resumed_at,
           epoch_us(coalesce(resumed_at, TIMESTAMP '2024-03-10 06:00:00')) - epoch_us(last_seen) AS silence
    FROM marks WHERE last_seen <= TIMESTAMP '2024-03-10 06:00:00'
)
SELECT feed_id, last_seen, resumed_at, silence // 1000 AS gap_ms FROM silences WHERE silence > 60000000
