-- One-minute bars of the ticks that arrived within a minute of their bar's end.
-- uses: traded_ticks
SELECT symbol, date_trunc('minute', trade_ts) AS bar_start,
       arg_min(price, tick_no) AS open_price, max(price) AS high_price, min(price) AS low_price,
       arg_max(price, tick_no) AS close_price, sum(volume) AS volume, count(*) AS ticks
FROM traded_ticks WHERE received_at < bar_start + INTERVAL 120 SECONDS GROUP BY ALL
