-- The first tick that lies furthest below its running peak.
-- uses: priced_ticks
WITH peaks AS (
    SELECT *, max(price) OVER (PARTITION BY symbol ORDER BY tick_no) AS peak_price FROM priced_ticks
)
SELECT symbol, 1 - price / peak_price AS drawdown, peak_price,
       min(trade_ts) OVER (PARTITION BY symbol, peak_price) AS peak_ts, price AS trough_price, trade_ts AS trough_ts
FROM peaks QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY drawdown DESC, tick_no) = 1
