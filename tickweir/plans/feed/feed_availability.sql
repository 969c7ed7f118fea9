-- Observed and stalled time between consecutive beats, split by hour.
-- uses: feed_beats
WITH waits AS (
    SELECT feed_id, received_at AS beat, lead(received_at) OVER (PARTITION BY feed_id ORDER BY received_at) AS next_beat
    FROM feed_beats
), hours AS (
    SELECT *, unnest(generate_series(date_trunc('hour', beat), next_beat, INTERVAL 1 HOUR)) AS hour_start FROM waits
), parts AS (
    SELECT *, epoch_us(least(next_beat, hour_start + INTERVAL 1 HOUR)) AS end_us FROM hours
)
SELECT feed_id, hour_start,
       sum(end_us - epoch_us(greatest(beat, hour_start)))::BIGINT AS observed_us,
       sum(greatest(end_us - epoch_us(greatest(beat + INTERVAL 1 MINUTE, hour_start)), 0))::BIGINT AS stalled_us,
       (observed_us - stalled_us) / observed_us AS availability
FROM parts GROUP BY feed_id, hour_start HAVING observed_us > 0
