-- The records of the tick topic that follow the schema, decoded.
-- uses: distinct_records
WITH documents AS MATERIALIZED (
    SELECT partition_id, record_offset, try_cast(try(decode(record_value)) AS JSON) AS document
    FROM distinct_records WHERE topic = 'price_ticks'
), typed AS (
    SELECT partition_id, record_offset,
           try_cast(document ->> '$.timestamp_ms' AS BIGINT) AS timestamp_ms,
           document ->> '$.symbol' AS symbol,
           try_cast(document ->> '$.price' AS DOUBLE) AS price,
           try_cast(document ->> '$.volume' AS DOUBLE) AS volume,
           try_cast(document ->> '$.received_at' AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS received_at
    FROM documents
    WHERE json_type(document, '$.timestamp_ms') IN ('BIGINT', 'UBIGINT')
      AND regexp_matches(json_extract_string(document, '$.received_at'), 'T.*(Z|[+-]\d\d:\d\d)$')
      AND coalesce(json_type(document, '$.symbol'), 'NULL') IN ('VARCHAR', 'NULL')
      AND coalesce(json_type(document, '$.price'), 'NULL') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL')
      AND coalesce(json_type(document, '$.volume'), 'NULL') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL')
)
SELECT * FROM typed WHERE timestamp_ms BETWEEN -62135596800000 AND 253402300799999 AND received_at IS NOT NULL
