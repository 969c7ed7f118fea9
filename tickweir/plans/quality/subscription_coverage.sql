-- The subscription list against the stored symbols.
-- uses: stored_ticks
SELECT symbol, bool_or(subscribed IS NOT NULL) AS subscribed, count(received_at) AS ticks,
       count(DISTINCT date_trunc('minute', received_at)) AS active_minutes,
       min(received_at) AS first_received_at, max(received_at) AS last_received_at
FROM stored_ticks FULL JOIN (SELECT DISTINCT symbol, true AS subscribed FROM subscriptions) USING (symbol)
WHERE symbol IS NOT NULL GROUP BY symbol
