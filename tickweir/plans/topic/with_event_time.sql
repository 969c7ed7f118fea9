-- The trade time from epoch milliseconds.
-- uses: stored_ticks
SELECT * REPLACE (make_timestamp(timestamp_ms * 1000) AS trade_ts) FROM stored_ticks
