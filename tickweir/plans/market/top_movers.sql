-- The five largest hourly changes.
-- uses: priced_ticks
WITH hours AS (
    SELECT date_trunc('hour', trade_ts) AS hour_start, symbol, arg_min(price, tick_no) AS open_price,
           arg_max(price, tick_no) AS close_price, close_price / open_price - 1 AS price_change
    FROM priced_ticks GROUP BY hour_start, symbol
)
SELECT hour_start, (row_number() OVER (PARTITION BY hour_start ORDER BY abs(price_change) DESC, symbol))::INT AS place,
       symbol, open_price, close_price, price_change
FROM hours WHERE open_price <> close_price QUALIFY place <= 5
