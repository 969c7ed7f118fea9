-- Each tick against the newest trade that arrived strictly before it.
-- uses: stored_ticks
WITH judged AS (
    SELECT symbol, greatest(max(timestamp_ms) OVER earlier - timestamp_ms, 0) AS lateness
    FROM stored_ticks WHERE symbol IS NOT NULL
    WINDOW earlier AS (PARTITION BY symbol ORDER BY received_at RANGE UNBOUNDED PRECEDING EXCLUDE GROUP)
)
SELECT symbol, count(*) AS ticks, count(*) FILTER (lateness > 0) AS late_ticks,
       count(*) FILTER (lateness > 1000) AS over_1s, count(*) FILTER (lateness > 60000) AS over_60s,
       max(lateness) AS max_lateness_ms
FROM judged GROUP BY symbol
