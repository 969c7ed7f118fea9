-- The stored ticks of the subscribed symbols.
-- uses: stored_ticks
SELECT * FROM stored_ticks WHERE symbol IN (SELECT symbol FROM subscriptions)
