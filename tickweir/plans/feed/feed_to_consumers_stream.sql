-- Each subscribed symbol's tick count and latest price.
-- uses: normalize_ticks
SELECT symbol, count(*) AS history_ticks,
       max(timestamp_ms) FILTER (price IS NOT NULL) AS latest_ms,
       last(price ORDER BY timestamp_ms, received_at, price) FILTER (price IS NOT NULL) AS latest_price
FROM normalize_ticks GROUP BY symbol
