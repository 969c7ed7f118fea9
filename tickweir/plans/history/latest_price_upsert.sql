-- Each symbol's greatest tick of both sides; history wins a tie.
-- uses: stored_ticks, topic_ticks
SELECT symbol, price, timestamp_ms, received_at,
       CASE WHEN record_offset IS NULL THEN 'kept'
            WHEN count(trade_ts) OVER (PARTITION BY symbol) > 0 THEN 'updated' ELSE 'inserted' END AS outcome
FROM (SELECT * FROM stored_ticks UNION ALL BY NAME SELECT * FROM topic_ticks)
WHERE symbol IS NOT NULL AND NOT isnan(price)
QUALIFY row_number() OVER (
    PARTITION BY symbol ORDER BY timestamp_ms DESC, received_at DESC, price DESC, record_offset NULLS FIRST) = 1
