-- The highest finite value of each series at each time.
-- uses: named_samples
SELECT metric, series, topic, instance, mode, ts, max(sample_value) AS sample_value
FROM named_samples WHERE isfinite(sample_value) GROUP BY ALL
