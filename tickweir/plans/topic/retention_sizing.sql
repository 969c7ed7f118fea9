-- Each partition's fullest 15 minutes.
-- uses: distinct_records
WITH held AS (
    SELECT topic, partition_id, (sum(size) OVER kept)::BIGINT AS peak_bytes, sent_at AS peak_at,
           count(*) OVER kept AS peak_records
    FROM distinct_records
    WINDOW kept AS (PARTITION BY topic, partition_id ORDER BY sent_at RANGE INTERVAL 15 MINUTES PRECEDING)
)
SELECT *, peak_bytes / 268435456 AS budget_share FROM held
QUALIFY row_number() OVER (PARTITION BY topic, partition_id ORDER BY peak_bytes DESC, peak_at) = 1
