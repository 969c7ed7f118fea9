-- The increases of the tick topic's end offsets.
-- uses: range_increases
SELECT * FROM range_increases WHERE metric = 'kafka_topic_partition_current_offset' AND topic = 'price_ticks'
