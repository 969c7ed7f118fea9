-- Nearest-rank percentiles of the delay.
-- uses: stored_ticks
WITH days AS (
    SELECT symbol, received_at::DATE AS received_date, count(*) AS ticks,
           count(*) FILTER (received_at < trade_ts) AS negative_ticks,
           list_sort(list(epoch_us(received_at) - epoch_us(trade_ts))) AS delays
    FROM stored_ticks WHERE symbol IS NOT NULL GROUP BY ALL
)
SELECT * EXCLUDE (delays), delays[(ticks * 50 + 99) // 100] AS p50_us, delays[(ticks * 95 + 99) // 100] AS p95_us,
       delays[(ticks * 99 + 99) // 100] AS p99_us, delays[ticks] AS max_us
FROM days
