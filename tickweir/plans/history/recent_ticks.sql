-- The ticks traded in the history's last 24 hours.
-- uses: write_history
SELECT * FROM write_history WHERE trade_ts BETWEEN TIMESTAMP '2024-03-08 06:00:00' AND TIMESTAMP '2024-03-09 06:00:00'
