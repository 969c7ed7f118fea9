-- What three byte budgets keep.
-- uses: record_depths
WITH trials AS (SELECT *, unnest([268435456, 1048576, 32768]::BIGINT[]) AS max_bytes FROM record_depths)
SELECT topic, partition_id, max_bytes,
       count(*) FILTER (depth <= max_bytes) AS kept_records,
       sum(if(depth <= max_bytes, size, 0))::BIGINT AS kept_bytes,
       count(*) FILTER (depth > max_bytes) AS dropped_records,
       min(record_offset) FILTER (depth <= max_bytes) AS first_kept_offset,
       min(sent_at) FILTER (depth <= max_bytes) AS oldest_sent_at
FROM trials GROUP BY ALL
