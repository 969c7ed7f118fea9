-- The faultless elements as ticks.
-- uses: trade_elements
SELECT frame_id, pos,
       make_timestamp((element ->> '$.t')::BIGINT * 1000) AS trade_ts,
       (element ->> '$.t')::BIGINT AS timestamp_ms,
       element ->> '$.s' AS symbol,
       (element ->> '$.p')::DOUBLE AS price,
       (element ->> '$.v')::DOUBLE AS volume,
       coalesce(received_at, TIMESTAMP '2024-03-10 06:00:00') AS received_at
FROM trade_elements WHERE fault IS NULL
