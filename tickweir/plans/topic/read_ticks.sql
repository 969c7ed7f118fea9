-- Every record of the tick topic, with its tick if it is one.
-- uses: distinct_records, topic_ticks
SELECT partition_id, record_offset, sent_at, timestamp_ms IS NOT NULL AS is_tick,
       timestamp_ms, symbol, price, volume, received_at
FROM distinct_records LEFT JOIN topic_ticks USING (partition_id, record_offset)
WHERE topic = 'price_ticks'
