-- Each date's ticks before and after the last ones arrive; the second export writes the dates that gained any.
-- uses: stored_ticks
SELECT export_no, trade_ts::DATE AS trade_date, count(*) AS ticks, count(DISTINCT symbol) AS symbols,
       min(trade_ts) AS first_ts, max(trade_ts) AS last_ts,
       export_no = 1 OR max(received_at) >= TIMESTAMP '2024-03-08' AS written
FROM (
    SELECT 1 AS export_no, * FROM stored_ticks WHERE received_at < TIMESTAMP '2024-03-08'
    UNION ALL
    SELECT 2, * FROM stored_ticks
)
GROUP BY export_no, trade_date
