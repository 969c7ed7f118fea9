-- The log return of each hour that follows an hour with a close.
-- uses: priced_ticks
WITH closes AS (
    SELECT symbol, date_trunc('hour', trade_ts) AS hour_start, arg_max(price, tick_no) AS close
    FROM priced_ticks GROUP BY ALL
)
SELECT later.symbol, later.hour_start, ln(later.close / earlier.close) AS log_return
FROM closes later JOIN closes earlier
  ON later.symbol = earlier.symbol AND later.hour_start = earlier.hour_start + INTERVAL 1 HOUR
