-- Each tick valued at its quote asset's hourly cash rate.
-- uses: traded_ticks
WITH listed AS (
    SELECT *, date_trunc('hour', trade_ts) AS hour_start FROM traded_ticks JOIN instruments USING (symbol)
), rates AS (
    SELECT base_asset AS asset, hour_start AS rate_hour, sum(price * volume) / sum(volume) AS rate
    FROM listed WHERE quote_asset = 'DOLQ' GROUP BY ALL
), valued AS (
    SELECT *, price * volume * if(quote_asset = 'DOLQ', 1, rate) AS worth
    FROM listed LEFT JOIN rates ON asset = quote_asset AND rate_hour = hour_start
)
SELECT trade_date, venue, base_asset, count(*) AS ticks, count(*) - count(worth) AS unvalued_ticks,
       coalesce(sum(worth), 0) AS turnover
FROM valued GROUP BY ROLLUP (trade_date, venue, base_asset)
