-- Trailing five minutes of each partition's rates.
-- uses: per_second
WITH ranges AS (
    SELECT series, ts AS rated_at, messages_per_second AS rate,
           unnest(range(ts, ts + INTERVAL 5 MINUTES, INTERVAL 1 MINUTE)) AS step
    FROM per_second
)
SELECT series, step AS ts, count(*) AS points, arg_max(rate, rated_at) AS last_rate, max(rate) AS peak_rate
FROM ranges GROUP BY ALL
