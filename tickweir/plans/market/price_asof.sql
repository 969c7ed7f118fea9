-- The greatest tick among those that had arrived at each lookup.
-- uses: stored_ticks
WITH known AS (
    SELECT DISTINCT symbol, received_at AS known_at,
           max({timestamp_ms: timestamp_ms, received_at: received_at, price: price})
               OVER (PARTITION BY symbol ORDER BY received_at) AS tick
    FROM stored_ticks WHERE NOT isnan(price)
), lookups AS (SELECT lookup_id, symbol, asked_at AT TIME ZONE 'UTC' AS asked_at FROM price_lookups)
SELECT l.*, tick.price, tick.timestamp_ms, tick.received_at
FROM lookups l ASOF LEFT JOIN known k ON l.symbol = k.symbol AND l.asked_at >= k.known_at
