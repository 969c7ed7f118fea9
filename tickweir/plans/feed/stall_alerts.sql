-- An alert at each whole minute of a stall, strictly before it ends.
-- uses: detect_stalls
SELECT feed_id, last_seen,
       unnest(range(last_seen + INTERVAL 1 MINUTE, coalesce(resumed_at, TIMESTAMP '2024-03-10 06:00:00'),
                    INTERVAL 1 MINUTE)) AS fired_at
FROM detect_stalls
