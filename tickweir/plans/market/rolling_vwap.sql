-- Sums over the trailing five minutes, the left edge excluded.
-- uses: traded_ticks
SELECT DISTINCT ON (symbol, trade_ts) symbol, trade_ts, count(*) OVER recent AS ticks,
       sum(t.volume) OVER recent AS volume, sum(price * t.volume) OVER recent / sum(t.volume) OVER recent AS vwap
FROM traded_ticks t WINDOW recent AS (PARTITION BY symbol ORDER BY epoch_us(trade_ts) RANGE 299999999 PRECEDING)
