-- The growth of the processor counters per five minutes.
-- uses: finite_samples
WITH grown AS (
    SELECT *, lag(sample_value) OVER (PARTITION BY series ORDER BY ts) AS before,
           if(sample_value < before, sample_value, sample_value - before) AS growth
    FROM finite_samples WHERE metric = 'node_cpu_seconds_total' AND instance IS NOT NULL AND mode IS NOT NULL
)
SELECT instance, time_bucket(INTERVAL 5 MINUTES, ts) AS period_start, sum(growth) AS cpu_seconds,
       coalesce(sum(growth) FILTER (mode <> 'idle'), 0) / sum(growth) AS busy_share
FROM grown GROUP BY ALL HAVING sum(growth) > 0
