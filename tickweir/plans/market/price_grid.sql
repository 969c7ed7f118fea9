-- The last tick of each minute's trailing 15 minutes.
-- uses: priced_ticks
WITH reach AS (
    SELECT *, unnest(range(date_trunc('minute', trade_ts), trade_ts + INTERVAL 15 MINUTES, INTERVAL 1 MINUTE)) AS ts
    FROM priced_ticks
)
SELECT symbol, ts, arg_max(price, tick_no) AS price, max(trade_ts) AS trade_ts
FROM reach WHERE ts >= reach.trade_ts GROUP BY ALL
