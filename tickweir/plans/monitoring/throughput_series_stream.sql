-- The ten-minute rate at every minute that has one.
-- uses: offset_increases
SELECT topic, ts, sum(increase) / 600 AS messages_per_second FROM offset_increases WHERE range_s = 600 GROUP BY ALL
