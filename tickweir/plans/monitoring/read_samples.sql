-- The collected samples without their origin.
-- uses: collect_samples
SELECT metric, series, ts, sample_value FROM collect_samples
