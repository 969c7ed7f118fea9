-- Each series' last value that is a number.
-- uses: named_samples
SELECT metric, series, ts, sample_value FROM named_samples WHERE NOT isnan(sample_value)
QUALIFY row_number() OVER (PARTITION BY metric, series ORDER BY ts DESC, sample_value DESC) = 1
