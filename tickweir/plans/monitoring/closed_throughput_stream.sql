-- The ten-minute rate at the minutes that lie five or more before the newest end offset.
-- uses: throughput_series_stream, finite_samples
SELECT * FROM throughput_series_stream
WHERE ts <= (
    SELECT max(ts) - INTERVAL 5 MINUTE FROM finite_samples
    WHERE metric = 'kafka_topic_partition_current_offset' AND topic = 'price_ticks'
)
