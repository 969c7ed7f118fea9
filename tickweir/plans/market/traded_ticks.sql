-- The priced ticks with a usable volume.
-- uses: priced_ticks
SELECT * FROM priced_ticks WHERE isfinite(volume) AND volume > 0
