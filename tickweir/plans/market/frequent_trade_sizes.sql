-- The volumes of at least one percent of a symbol's ticks.
SELECT symbol, volume, (sum(count(*)) OVER (PARTITION BY symbol))::BIGINT AS symbol_ticks, count(*) AS count_estimate
FROM tick_history WHERE symbol IS NOT NULL AND isfinite(volume) AND volume > 0
GROUP BY symbol, volume QUALIFY 100 * count_estimate >= symbol_ticks
