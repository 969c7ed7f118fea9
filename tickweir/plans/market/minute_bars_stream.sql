-- One-minute bars of the topic's ticks.
-- uses: topic_ticks
SELECT symbol, date_trunc('minute', make_timestamp(timestamp_ms * 1000)) AS bar_start,
       first(price ORDER BY timestamp_ms, received_at, partition_id, record_offset) AS open_price,
       max(price) AS high_price, min(price) AS low_price,
       last(price ORDER BY timestamp_ms, received_at, partition_id, record_offset) AS close_price,
       sum(volume) AS volume, count(*) AS ticks
FROM topic_ticks WHERE symbol IS NOT NULL AND price > 0 AND volume > 0 GROUP BY ALL
