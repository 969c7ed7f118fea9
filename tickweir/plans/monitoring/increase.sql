-- The ten-minute increase of each partition.
-- uses: offset_increases
SELECT series, ts, increase FROM offset_increases WHERE range_s = 600
