-- Runs of beats at most 60 seconds apart.
-- uses: feed_beats
WITH marked AS (
    SELECT *, received_at - lag(received_at) OVER (PARTITION BY feed_id ORDER BY received_at) AS wait FROM feed_beats
), numbered AS (
    SELECT *, count(*) FILTER (wait > INTERVAL 1 MINUTE) OVER (PARTITION BY feed_id ORDER BY received_at) AS run
    FROM marked
)
SELECT feed_id, min(received_at) AS started_at, max(received_at) AS ended_at,
       count(*) AS beats, sum(elements)::BIGINT AS elements
FROM numbered GROUP BY feed_id, run
