-- Each record with the bytes from it to the end of its partition.
-- uses: distinct_records
SELECT *, sum(size) OVER (PARTITION BY topic, partition_id ORDER BY record_offset DESC) AS depth FROM distinct_records
