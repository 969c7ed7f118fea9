-- Bars of four widths, each straight from the ticks.
-- uses: traded_ticks
SELECT symbol, width_s, time_bucket(to_seconds(width_s), trade_ts) AS bar_start,
       arg_min(price, tick_no) AS open_price, max(price) AS high_price, min(price) AS low_price,
       arg_max(price, tick_no) AS close_price, sum(volume) AS volume, count(*) AS ticks,
       sum(price * volume) / sum(volume) AS vwap
FROM (SELECT *, unnest([60, 300, 3600, 86400]) AS width_s FROM traded_ticks) GROUP BY ALL
