-- Each tick against the median of up to 21 around it.
-- uses: priced_ticks
SELECT symbol, trade_ts, received_at, price,
       median(price) OVER (PARTITION BY symbol ORDER BY tick_no ROWS BETWEEN 10 PRECEDING AND 10 FOLLOWING)
           AS local_median
FROM priced_ticks QUALIFY abs(ln(price / local_median)) > 0.05
