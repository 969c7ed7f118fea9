-- Every tick of the topic with its trade date.
-- uses: topic_ticks
SELECT partition_id, record_offset, make_timestamp(timestamp_ms * 1000)::DATE AS trade_date,
       make_timestamp(timestamp_ms * 1000) AS trade_ts, symbol, price, volume, received_at
FROM topic_ticks
