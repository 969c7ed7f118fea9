-- Fault counts per day and venue.
-- uses: stored_ticks
SELECT received_at::DATE AS received_date, venue, count(*) AS ticks,
       count(*) - count(symbol) AS null_symbols, count(*) - count(price) AS null_prices,
       count(*) - count(volume) AS null_volumes,
       count(*) FILTER (NOT isfinite(price) OR price <= 0) AS bad_prices,
       count(*) FILTER (NOT isfinite(volume) OR volume <= 0) AS bad_volumes,
       count(*) FILTER (trade_ts > received_at) AS future_trades,
       count(*) - count(DISTINCT (trade_ts, timestamp_ms, symbol, price, volume, received_at)) AS repeats
FROM stored_ticks LEFT JOIN instruments USING (symbol) GROUP BY ALL
