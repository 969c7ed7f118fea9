-- Daily volume by bands of 50 price steps.
-- uses: traded_ticks
WITH bands AS (
    SELECT symbol, trade_date, round(price / tick_size)::BIGINT // 50 AS band, count(*) AS ticks, sum(volume) AS volume
    FROM traded_ticks JOIN instruments USING (symbol) WHERE isfinite(tick_size) AND tick_size > 0 GROUP BY ALL
)
SELECT *, volume / sum(volume) OVER (PARTITION BY symbol, trade_date) AS volume_share FROM bands
