-- Each frame with its type and, if it has one, its list.
-- uses: read_frames
WITH documents AS (
    SELECT *, CASE WHEN json_valid(raw) THEN raw::JSON END AS document FROM read_frames
)
SELECT frame_id, feed_id, raw, received_at,
       json_type(document) IS DISTINCT FROM 'OBJECT' AS corrupt,
       json_extract_string(document, '$.type') AS frame_type,
       CASE WHEN json_type(document, '$.data') = 'ARRAY' THEN json_extract(document, '$.data[*]') END AS data
FROM documents
