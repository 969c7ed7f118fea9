-- Each partition's end offset after each instant at which it got a record.
-- uses: distinct_records
SELECT DISTINCT topic, partition_id, sent_at,
       1 + max(record_offset) OVER (PARTITION BY topic, partition_id ORDER BY sent_at) AS end_offset
FROM distinct_records
