-- The subscribed ticks received, and the alerts fired, in each minute.
-- uses: normalize_ticks, stall_alerts
WITH events AS (
    SELECT received_at AS instant, true AS is_tick FROM normalize_ticks
    UNION ALL
    SELECT fired_at, false FROM stall_alerts
)
SELECT date_trunc('minute', instant) AS minute_start,
       count(*) FILTER (is_tick) AS history_ticks, count(*) FILTER (NOT is_tick) AS alerts
FROM events GROUP BY ALL
