-- The lost elements that are ticks once their quoted numbers are unquoted.
-- uses: trade_elements
WITH lost AS (
    SELECT *, element ->> '$.p' AS p, element ->> '$.v' AS v, element ->> '$.t' AS t,
           '-?(0|[1-9][0-9]*)' AS whole, whole || '(\.[0-9]+)?([eE][+-]?[0-9]+)?' AS any_number
    FROM trade_elements WHERE fault IS NOT NULL AND list_has_all(json_keys(element), ['s', 'p', 'v', 't'])
)
SELECT frame_id, pos, try_cast(t AS BIGINT) AS timestamp_ms, element ->> '$.s' AS symbol,
       try_cast(p AS DOUBLE) AS price, try_cast(v AS DOUBLE) AS volume,
       coalesce(received_at, TIMESTAMP '2024-03-10 06:00:00') AS received_at,
       list_contains(json_type(element, ['$.p', '$.v', '$.t']), 'VARCHAR') AS repaired
FROM lost
WHERE regexp_full_match(t, whole) AND timestamp_ms BETWEEN -62135596800000 AND 253402300799999
  AND (p IS NULL OR regexp_full_match(p, any_number)) AND (v IS NULL OR regexp_full_match(v, any_number))
