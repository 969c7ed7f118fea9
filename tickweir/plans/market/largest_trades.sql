-- The ten largest volumes of each symbol and day.
-- uses: traded_ticks
SELECT symbol, trade_date,
       (row_number() OVER (PARTITION BY symbol, trade_date ORDER BY volume DESC, tick_no))::INT AS place,
       trade_ts, price, volume, volume / sum(volume) OVER (PARTITION BY symbol, trade_date) AS volume_share
FROM traded_ticks QUALIFY place <= 10
