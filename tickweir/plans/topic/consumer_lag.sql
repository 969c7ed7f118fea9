-- Each commit against the end of the log at its time.
-- uses: log_ends
WITH commits AS (
    SELECT consumer_group, topic, partition_id, committed_at AT TIME ZONE 'UTC' AS committed_at,
           max(next_offset) AS next_offset
    FROM consumer_commits WHERE next_offset IS NOT NULL GROUP BY ALL
)
SELECT c.*, end_offset, if(end_offset < next_offset, 0, end_offset - next_offset) AS lag_records
FROM commits c ASOF LEFT JOIN log_ends e
  ON c.topic = e.topic AND c.partition_id = e.partition_id AND c.committed_at >= e.sent_at
