-- With a sample at every minute, the increase depends only on the offsets nine minutes apart.
-- uses: offset_samples, log_ends
WITH growth AS (
    SELECT s.topic, s.ts, coalesce(e.end_offset, 0) AS opening, s.end_offset - opening AS delta
    FROM offset_samples s ASOF LEFT JOIN log_ends e
      ON s.topic = e.topic AND s.partition_id = e.partition_id AND s.ts - INTERVAL 9 MINUTES >= e.sent_at
    WHERE s.topic = 'price_ticks'
)
SELECT topic, ts, sum(delta + least(delta / 9, opening)) / 600 AS messages_per_second FROM growth GROUP BY ALL
