-- Summaries of the ten-minute ranges.
-- uses: sample_ranges
SELECT metric, series, ts, count(*) AS samples, min(sample_value) AS min_value, max(sample_value) AS max_value,
       avg(sample_value) AS avg_value
FROM sample_ranges WHERE range_s = 600 GROUP BY ALL
