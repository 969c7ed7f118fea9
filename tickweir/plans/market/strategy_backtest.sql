-- Each run of bars that follow a signal, with the equity after it.
-- uses: priced_ticks
WITH bars AS (
    SELECT symbol, date_trunc('minute', received_at) AS bar_start,
           first(price ORDER BY received_at, trade_ts, price) AS open_price,
           last(price ORDER BY received_at, trade_ts, price) AS close_price
    FROM priced_ticks GROUP BY ALL
), recent AS (
    SELECT *, list(close_price) OVER (in_time ROWS 239 PRECEDING) AS closes, lead(bar_start) OVER in_time AS next_start,
           coalesce(lead(open_price) OVER in_time, close_price) AS next_price, row_number() OVER in_time AS bar_no
    FROM bars WINDOW in_time AS (PARTITION BY symbol ORDER BY bar_start)
), held AS (
    SELECT * EXCLUDE (closes) FROM recent, (VALUES (5, 20), (10, 60), (30, 240)) AS settings(fast_bars, slow_bars)
    QUALIFY lag(len(closes) >= slow_bars AND ln(list_avg(closes[-fast_bars:]) / list_avg(closes[-slow_bars:])) > 0.0001)
            OVER (PARTITION BY symbol, slow_bars ORDER BY bar_start)
), numbered AS (
    SELECT *, bar_no - row_number() OVER (PARTITION BY symbol, slow_bars ORDER BY bar_start) AS run FROM held
), trades AS (
    SELECT symbol, fast_bars, slow_bars, min(bar_start) AS entered_at, first(open_price ORDER BY bar_no) AS entry_price,
           last(next_start ORDER BY bar_no) AS exited_at, last(next_price ORDER BY bar_no) AS exit_price
    FROM numbered GROUP BY symbol, fast_bars, slow_bars, run
)
SELECT *, product(0.998 * exit_price / entry_price) OVER (PARTITION BY symbol, slow_bars ORDER BY entered_at) AS equity
FROM trades
