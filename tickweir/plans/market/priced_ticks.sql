-- The ticks with a symbol and a usable price, numbered in trade order.
-- uses: stored_ticks
SELECT *, trade_ts::DATE AS trade_date,
       row_number() OVER (PARTITION BY symbol ORDER BY trade_ts, received_at, price, volume) AS tick_no
FROM stored_ticks WHERE symbol IS NOT NULL AND isfinite(price) AND price > 0
