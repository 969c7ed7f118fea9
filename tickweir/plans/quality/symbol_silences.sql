-- Pauses of subscribed symbols, with the ticks that arrived strictly inside them.
-- uses: stored_ticks
WITH counted AS (
    SELECT DISTINCT symbol, received_at, rank() OVER arrival - 1 AS earlier, count(*) OVER arrival AS so_far
    FROM stored_ticks WINDOW arrival AS (ORDER BY received_at)
)
SELECT symbol, received_at AS last_seen, lead(received_at) OVER own AS resumed_at,
       lead(earlier) OVER own - so_far AS other_ticks
FROM counted WHERE symbol IN (SELECT symbol FROM subscriptions)
WINDOW own AS (PARTITION BY symbol ORDER BY received_at)
QUALIFY resumed_at > last_seen + INTERVAL 60 SECONDS
