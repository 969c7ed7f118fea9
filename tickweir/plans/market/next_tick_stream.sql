-- The first price to arrive in the 60 seconds after each lookup.
-- uses: priced_ticks
WITH lookups AS (SELECT lookup_id, symbol, asked_at AT TIME ZONE 'UTC' AS asked_at FROM price_lookups)
SELECT l.*, price, received_at, epoch_us(received_at) - epoch_us(asked_at) AS wait_us
FROM lookups l LEFT JOIN priced_ticks t
  ON l.symbol = t.symbol AND received_at > asked_at AND received_at <= asked_at + INTERVAL 60 SECONDS
QUALIFY row_number() OVER (PARTITION BY lookup_id ORDER BY received_at, trade_ts, price) = 1
