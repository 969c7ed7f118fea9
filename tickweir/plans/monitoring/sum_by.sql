-- The newest end offsets of each five-minute range, added by topic.
-- uses: sample_ranges
WITH newest AS (
    SELECT topic, series, ts, arg_max(sample_value, sampled_at) AS end_offset
    FROM sample_ranges WHERE range_s = 300 AND metric = 'kafka_topic_partition_current_offset' GROUP BY ALL
)
SELECT topic, ts, sum(end_offset) AS total, count(*) AS series_count FROM newest GROUP BY ALL
