-- The holes between consecutive offsets.
-- uses: distinct_records
SELECT topic, partition_id,
       1 + lag(record_offset) OVER (PARTITION BY topic, partition_id ORDER BY record_offset) AS first_missing,
       record_offset - 1 AS last_missing, record_offset - first_missing AS missing_records, sent_at AS resumed_at
FROM distinct_records QUALIFY missing_records > 0
