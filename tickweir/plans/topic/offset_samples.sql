-- The end offsets on the minute grid of the last 24 hours.
-- uses: log_ends
WITH grid AS (
    SELECT *, unnest(generate_series(TIMESTAMP '2024-03-09 06:00:00', TIMESTAMP '2024-03-10 06:00:00',
                                     INTERVAL 1 MINUTE)) AS ts
    FROM (SELECT DISTINCT topic, partition_id FROM log_ends)
)
SELECT g.*, coalesce(end_offset, 0) AS end_offset
FROM grid g ASOF LEFT JOIN log_ends e ON g.topic = e.topic AND g.partition_id = e.partition_id AND g.ts >= e.sent_at
