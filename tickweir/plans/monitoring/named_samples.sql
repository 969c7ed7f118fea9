-- The stored samples with their labels as text.
SELECT metric,
       array_to_string([label.key || '=' || label.value FOR label IN list_sort(map_entries(labels))], ',') AS series,
       labels['topic'] AS topic, labels['instance'] AS instance, labels['mode'] AS mode,
       ts AT TIME ZONE 'UTC' AS ts, sample_value
FROM metric_samples
