-- Every element of a trade frame, with its fault or null.
-- uses: decoded_frames
WITH elements AS (
    SELECT frame_id, feed_id, received_at, (generate_subscripts(data, 1) - 1)::INT AS pos, unnest(data) AS element
    FROM decoded_frames WHERE frame_type = 'trade'
), judged AS (
    SELECT *, CASE
        WHEN NOT coalesce(list_has_all(json_keys(element), ['s', 'p', 'v', 't']), false) THEN 'missing_key'
        WHEN json_type(element, '$.t') NOT IN ('BIGINT', 'UBIGINT')
          OR try_cast(element ->> '$.t' AS HUGEINT) NOT BETWEEN -62135596800000 AND 253402300799999 THEN 'bad_time'
        WHEN json_type(element, '$.p') NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL')
          OR json_type(element, '$.v') NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL') THEN 'bad_type'
    END AS own_fault
    FROM elements
)
SELECT frame_id, feed_id, received_at, pos, element,
       CASE WHEN pos > min(pos) FILTER (own_fault IN ('missing_key', 'bad_time')) OVER (PARTITION BY frame_id)
            THEN 'after_bad_element' ELSE own_fault END AS fault
FROM judged
