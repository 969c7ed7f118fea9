-- Five-minute summaries of the samples that are more than 12 hours old.
-- uses: finite_samples
SELECT metric, series, time_bucket(INTERVAL 5 MINUTE, ts) AS period_start, count(*) AS samples,
       min(sample_value) AS min_value, max(sample_value) AS max_value, avg(sample_value) AS avg_value,
       arg_max(sample_value, ts) AS last_value,
       sum(coalesce(if(sample_value < earlier, sample_value, sample_value - earlier), 0))
           FILTER (metric = 'kafka_topic_partition_current_offset' OR ends_with(metric, '_total')) AS growth
FROM (
    SELECT *, lag(sample_value) OVER (PARTITION BY metric, series ORDER BY ts) AS earlier
    FROM finite_samples WHERE ts < TIMESTAMP '2024-03-09 18:00:00'
)
GROUP BY ALL
