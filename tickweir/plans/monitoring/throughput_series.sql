-- The ten-minute rate of the last 24 hours.
-- uses: throughput_series_stream
SELECT * FROM throughput_series_stream
WHERE ts BETWEEN TIMESTAMP '2024-03-09 06:00:00' AND TIMESTAMP '2024-03-10 06:00:00'
