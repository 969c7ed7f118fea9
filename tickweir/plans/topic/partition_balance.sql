-- The busiest partition of each topic and hour against the mean.
-- uses: distinct_records
WITH loads AS (
    SELECT topic, partition_id, date_trunc('hour', sent_at) AS hour_start, count(*) AS n, sum(size) AS bytes
    FROM distinct_records GROUP BY ALL
), widths AS (SELECT topic, count(DISTINCT partition_id) AS width FROM loads GROUP BY topic)
SELECT topic, hour_start, sum(n)::BIGINT AS records, sum(bytes)::BIGINT AS value_bytes, count(*) AS active_partitions,
       first(partition_id ORDER BY n DESC, partition_id) AS busiest_partition, max(n) / (sum(n) / width) AS skew
FROM loads JOIN widths USING (topic) GROUP BY topic, hour_start, width
