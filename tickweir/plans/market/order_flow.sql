-- Volume by the direction of the last price change.
-- uses: traded_ticks
WITH changes AS (
    SELECT *, nullif(sign(price - lag(price) OVER (PARTITION BY symbol ORDER BY tick_no)), 0) AS change
    FROM traded_ticks
), sides AS (
    SELECT *, last_value(change IGNORE NULLS) OVER (PARTITION BY symbol ORDER BY tick_no) AS side FROM changes
)
SELECT symbol, date_trunc('hour', trade_ts) AS hour_start, sum(if(side > 0, volume, 0)) AS buy_volume,
       sum(if(side < 0, volume, 0)) AS sell_volume, sum(if(side IS NULL, volume, 0)) AS unsided_volume
FROM sides GROUP BY ALL
