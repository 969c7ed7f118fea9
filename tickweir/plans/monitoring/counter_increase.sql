-- Both increases of every counter.
-- uses: range_increases
SELECT metric, series, range_s, ts, increase FROM range_increases
