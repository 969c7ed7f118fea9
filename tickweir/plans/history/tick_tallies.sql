-- How often each distinct tick is in the history and in the topic.
-- uses: stored_ticks, topic_ticks
SELECT timestamp_ms, symbol, price, volume, received_at,
       count(trade_ts) AS in_history, count(record_offset) AS in_topic
FROM (SELECT * FROM stored_ticks UNION ALL BY NAME SELECT * FROM topic_ticks) GROUP BY ALL
