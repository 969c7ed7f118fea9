-- The samples of the last 24 hours.
-- uses: named_samples
SELECT metric, series, ts, sample_value FROM named_samples
WHERE ts BETWEEN TIMESTAMP '2024-03-09 06:00:00' AND TIMESTAMP '2024-03-10 06:00:00'
