-- The root of each day's summed squared five-minute returns.
-- uses: priced_ticks
WITH closes AS (
    SELECT symbol, trade_date, time_bucket(INTERVAL 5 MINUTES, trade_ts) AS period, arg_max(price, tick_no) AS close
    FROM priced_ticks GROUP BY ALL
), changes AS (
    SELECT *, ln(close / lag(close) OVER (PARTITION BY symbol, trade_date ORDER BY period)) AS change FROM closes
)
SELECT symbol, trade_date, count(change) AS return_count, sqrt(sum(change * change)) AS volatility
FROM changes GROUP BY ALL
