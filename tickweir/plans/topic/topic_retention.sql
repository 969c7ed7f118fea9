-- What the age limit and each of two byte budgets keep together.
-- uses: record_depths
WITH trials AS (SELECT *, unnest([268435456, 2048]::BIGINT[]) AS max_bytes FROM record_depths),
judged AS (SELECT *, depth <= max_bytes AND sent_at >= TIMESTAMP '2024-03-10 05:45:00' AS kept FROM trials)
SELECT topic, partition_id, max_bytes, count(*) AS records, count(*) FILTER (kept) AS kept_records,
       sum(if(kept, size, 0))::BIGINT AS kept_bytes, min(record_offset) FILTER (kept) AS first_kept_offset
FROM judged GROUP BY ALL
