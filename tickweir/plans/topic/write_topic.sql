-- Ticks come back from the topic unchanged, except that JSON has no NaN or infinity.
-- uses: with_event_time
SELECT * REPLACE (if(isfinite(price), price, NULL) AS price, if(isfinite(volume), volume, NULL) AS volume)
FROM with_event_time
