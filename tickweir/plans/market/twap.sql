-- Each price weighted by the part of its holding time inside each hour.
-- uses: priced_ticks
WITH holds AS (
    SELECT *, least(lead(trade_ts) OVER (PARTITION BY symbol ORDER BY tick_no),
                    trade_ts + INTERVAL 15 MINUTES) AS held_to
    FROM priced_ticks
), hours AS (
    SELECT *, unnest(generate_series(date_trunc('hour', trade_ts), held_to, INTERVAL 1 HOUR)) AS hour_start FROM holds
), parts AS (
    SELECT *, epoch_us(least(held_to, hour_start + INTERVAL 1 HOUR)) - epoch_us(greatest(trade_ts, hour_start)) AS held
    FROM hours
)
SELECT symbol, hour_start, sum(held)::BIGINT AS covered_us, sum(price * held) / sum(held) AS twap
FROM parts WHERE held > 0 GROUP BY ALL
