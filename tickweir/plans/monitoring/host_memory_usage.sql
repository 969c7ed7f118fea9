-- Available memory paired with the total of the same series and time.
-- uses: finite_samples
WITH readings AS (
    SELECT free.instance, ts, (total.sample_value - free.sample_value) / total.sample_value AS used_share
    FROM finite_samples free JOIN finite_samples total USING (series, ts)
    WHERE free.metric = 'node_memory_MemAvailable_bytes' AND total.metric = 'node_memory_MemTotal_bytes'
      AND total.sample_value > 0 AND free.instance IS NOT NULL
)
SELECT instance, date_trunc('hour', ts) AS hour_start, count(*) AS readings, avg(used_share) AS avg_used_share,
       max(used_share) AS peak_used_share
FROM readings GROUP BY ALL
