-- Counter samples below their predecessor.
-- uses: finite_samples
SELECT metric, series, ts, lag(ts) OVER own AS previous_ts, lag(sample_value) OVER own AS value_before,
       sample_value AS value_after
FROM finite_samples WHERE metric = 'kafka_topic_partition_current_offset' OR ends_with(metric, '_total')
WINDOW own AS (PARTITION BY metric, series ORDER BY ts)
QUALIFY value_after < value_before
