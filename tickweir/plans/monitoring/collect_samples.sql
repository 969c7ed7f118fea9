-- The well-formed lines of known targets' scrapes.
WITH lines AS (
    SELECT scrape_id, scraped_at AT TIME ZONE 'UTC' AS ts, job, instance,
           generate_subscripts(string_split(body, chr(10)), 1)::INT AS line_no,
           unnest(string_split(body, chr(10))) AS line
    FROM scrapes JOIN scrape_targets USING (target_id)
), parts AS (
    SELECT *, regexp_extract_all(line, '(\w+)=("(?:[^"\\]|\\.)*")', 1) AS names,
           regexp_extract_all(line, '(\w+)=("(?:[^"\\]|\\.)*")', 2) AS texts,
           try_cast(string_split(line, ' ')[-1] AS DOUBLE) AS number
    FROM lines
    WHERE regexp_full_match(regexp_replace(line, '"([^"\\]|\\[\\"n])*"', '""', 'g'),
        '[A-Za-z_]\w*(\{([A-Za-z_]\w*=""(,[A-Za-z_]\w*="")*)?\})? (-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?|NaN|[+-]Inf)')
), labelled AS (
    SELECT *, [{key: 'job', value: job}, {key: 'instance', value: instance}] || [
        {key: if(name IN ('job', 'instance'), 'exported_' || name, name), value: json_extract_string(texts[i], '$')}
        FOR name, i IN names
        IF NOT (name IN ('exported_job', 'exported_instance') AND list_contains(names, name[10:]))] AS labels
    FROM parts WHERE list_unique(names) = len(names)
)
SELECT scrape_id, line_no, regexp_extract(line, '^\w+') AS metric,
       array_to_string([label.key || '=' || label.value FOR label IN list_sort(labels)], ',') AS series,
       ts, if(isfinite(number), number, NULL) AS sample_value
FROM labelled
