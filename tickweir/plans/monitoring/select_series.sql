-- The tick topic's end offsets of the last 24 hours.
-- uses: named_samples
SELECT series, ts, sample_value FROM named_samples
WHERE metric = 'kafka_topic_partition_current_offset' AND topic = 'price_ticks'
  AND ts BETWEEN TIMESTAMP '2024-03-09 06:00:00' AND TIMESTAMP '2024-03-10 06:00:00'
