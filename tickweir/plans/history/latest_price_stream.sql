-- Each symbol's greatest quoted tick in the topic.
-- uses: topic_ticks
SELECT symbol, price, volume, timestamp_ms, received_at
FROM topic_ticks WHERE symbol IS NOT NULL AND price IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY symbol ORDER BY timestamp_ms DESC, received_at DESC, partition_id DESC, record_offset DESC) = 1
