-- Each symbol's greatest quoted tick in the history.
-- uses: stored_ticks
SELECT symbol, price, volume, timestamp_ms, received_at
FROM stored_ticks WHERE symbol IS NOT NULL AND NOT isnan(price)
QUALIFY row_number() OVER (
    PARTITION BY symbol ORDER BY timestamp_ms DESC, received_at DESC, price DESC, volume DESC NULLS LAST) = 1
