-- The service publishes what the batch job does.
-- uses: publish_ticks
SELECT * FROM publish_ticks
