-- Runs of minutes at 80 messages per second or more.
-- uses: offset_increases
WITH high AS (
    SELECT instance, ts, sum(increase) / 600 AS rate FROM offset_increases WHERE range_s = 600
    GROUP BY ALL HAVING round(rate, 6) >= 80
), runs AS (SELECT *, ts - to_minutes(row_number() OVER (PARTITION BY instance ORDER BY ts)) AS run FROM high)
SELECT instance, min(ts) AS started_at, max(ts) AS ended_at, max(rate) AS peak_rate FROM runs GROUP BY instance, run
