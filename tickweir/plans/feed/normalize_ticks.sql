-- The ticks of the subscribed symbols.
-- uses: project_ticks
SELECT * FROM project_ticks WHERE symbol IN (SELECT symbol FROM subscriptions)
