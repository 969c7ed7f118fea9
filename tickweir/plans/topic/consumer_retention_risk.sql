-- The expired records that no commit of a group had passed in time.
-- uses: distinct_records
WITH judged AS (
    SELECT g.*, r.record_offset, NOT EXISTS (
        SELECT 1 FROM consumer_commits c
        WHERE c.consumer_group = g.consumer_group AND c.topic = g.topic AND c.partition_id = g.partition_id
          AND c.next_offset > r.record_offset
          AND c.committed_at AT TIME ZONE 'UTC' <= r.sent_at + INTERVAL 15 MINUTES) AS missed
    FROM (SELECT DISTINCT consumer_group, topic, partition_id FROM consumer_commits) g
    LEFT JOIN distinct_records r
      ON r.topic = g.topic AND r.partition_id = g.partition_id AND r.sent_at <= TIMESTAMP '2024-03-10 05:45:00'
)
SELECT consumer_group, topic, partition_id, count(record_offset) AS due_records,
       count(record_offset) FILTER (missed) AS missed_records, min(record_offset) FILTER (missed) AS first_missed_offset
FROM judged GROUP BY ALL
