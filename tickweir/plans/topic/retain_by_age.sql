-- The records of the last 15 minutes.
-- uses: distinct_records
SELECT topic, partition_id, record_offset, sent_at, size
FROM distinct_records WHERE sent_at >= TIMESTAMP '2024-03-10 05:45:00'
