-- The least-squares line through each file system's free bytes.
-- uses: finite_samples
WITH timed AS (
    SELECT *, (epoch_us(ts) - epoch_us(TIMESTAMP '2024-03-10 06:00:00')) / 3.6e9 AS hours
    FROM finite_samples WHERE metric = 'node_filesystem_avail_bytes'
), fits AS (
    SELECT series, count(*) AS samples, regr_slope(sample_value, hours) AS slope,
           regr_intercept(sample_value, hours) AS bytes_now
    FROM timed GROUP BY series HAVING count(*) > 1
)
SELECT series, samples, slope AS bytes_per_hour, bytes_now + 24 * slope AS predicted_bytes,
       if(slope < 0, -bytes_now / slope, NULL) AS hours_left
FROM fits
