-- The five-minute rate of each partition.
-- uses: offset_increases
SELECT series, ts, increase / 300 AS messages_per_second FROM offset_increases WHERE range_s = 300
