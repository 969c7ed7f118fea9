-- Each record of the log once, with its size.
SELECT DISTINCT topic, partition_id, record_offset, record_value,
       coalesce(octet_length(record_value), 0) AS size, sent_at AT TIME ZONE 'UTC' AS sent_at
FROM topic_records
