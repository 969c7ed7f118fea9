-- The newest sample of each five-minute range.
-- uses: sample_ranges
SELECT metric, series, ts, sample_value, sampled_at FROM sample_ranges WHERE range_s = 300
QUALIFY row_number() OVER (PARTITION BY metric, series, ts ORDER BY sampled_at DESC) = 1
