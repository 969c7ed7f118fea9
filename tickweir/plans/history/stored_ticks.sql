-- The stored ticks, with times in UTC.
SELECT trade_ts AT TIME ZONE 'UTC' AS trade_ts, timestamp_ms, symbol, price, volume,
       received_at AT TIME ZONE 'UTC' AS received_at
FROM tick_history
