-- Ticks grouped by the fiftieth of the day's volume in which they begin.
-- uses: traded_ticks
WITH sized AS (SELECT *, greatest(round(volume * 1000000), 1)::HUGEINT AS units FROM traded_ticks), placed AS (
    SELECT *, (50 * (sum(units) OVER (PARTITION BY symbol, trade_date ORDER BY tick_no) - units)
               // sum(units) OVER (PARTITION BY symbol, trade_date))::INT AS bar_no
    FROM sized
)
SELECT symbol, trade_date, bar_no, min(trade_ts) AS first_ts, max(trade_ts) AS last_ts,
       arg_min(price, tick_no) AS open_price, arg_max(price, tick_no) AS close_price,
       sum(volume) AS volume, count(*) AS ticks
FROM placed GROUP BY ALL
