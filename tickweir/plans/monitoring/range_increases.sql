-- Each counter's extrapolated growth in every range with two samples or more.
-- uses: sample_ranges
WITH paired AS (
    SELECT *, lag(sample_value) OVER (PARTITION BY metric, series, range_s, ts ORDER BY sampled_at) AS before
    FROM sample_ranges WHERE metric = 'kafka_topic_partition_current_offset' OR ends_with(metric, '_total')
), seen AS (
    SELECT metric, series, topic, instance, range_s, ts, count(*) - 1 AS intervals,
           sum(if(sample_value < before, sample_value, sample_value - before)) AS delta,
           first(sample_value ORDER BY sampled_at) AS opening,
           epoch_us(max(sampled_at)) - epoch_us(min(sampled_at)) AS span,
           epoch_us(min(sampled_at)) - epoch_us(ts) + range_s * 1000000 AS head,
           epoch_us(ts) - epoch_us(max(sampled_at)) AS tail
    FROM paired GROUP BY metric, series, topic, instance, range_s, ts HAVING count(*) > 1
), extended AS (
    SELECT * REPLACE (if(10 * head * intervals >= 11 * span, span / intervals / 2, head) AS head,
                      if(10 * tail * intervals >= 11 * span, span / intervals / 2, tail) AS tail)
    FROM seen
)
SELECT metric, series, topic, instance, range_s, ts,
       delta * (span + if(delta > 0 AND opening >= 0, least(head, span * opening / delta), head) + tail) / span
           AS increase
FROM extended
