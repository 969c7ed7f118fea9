-- Every tick with its trade date.
-- uses: stored_ticks
SELECT *, trade_ts::DATE AS trade_date FROM stored_ticks
