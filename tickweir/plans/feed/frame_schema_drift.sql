-- The keys of trade elements by kind of value.
-- uses: trade_elements
WITH fields AS (
    SELECT *, unnest(list_distinct(json_keys(element))) AS field_name FROM trade_elements
)
SELECT field_name,
       CASE json_type(element, '/' || field_name)
           WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
           WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'object' ELSE 'number' END AS value_kind,
       count(*) AS elements, count(DISTINCT feed_id) AS feeds,
       min(received_at) AS first_seen, max(received_at) AS last_seen
FROM fields GROUP BY ALL
