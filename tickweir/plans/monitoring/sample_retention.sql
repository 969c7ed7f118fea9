-- The last 12 hours by block and metric.
-- uses: named_samples
SELECT time_bucket(INTERVAL 2 HOURS, ts) AS block_start, metric, count(*) AS samples,
       count(DISTINCT series) AS series_count, min(ts) AS first_ts, max(ts) AS last_ts
FROM named_samples WHERE ts >= TIMESTAMP '2024-03-09 18:00:00' GROUP BY ALL
