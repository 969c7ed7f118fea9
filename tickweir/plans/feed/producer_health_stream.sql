-- What each feed delivered in each minute, and how much of it was sent or lost.
-- uses: decoded_frames, trade_elements
WITH elements AS (
    SELECT frame_id, count(*) - count(fault) AS sent, count(fault) AS lost FROM trade_elements GROUP BY frame_id
)
SELECT feed_id, date_trunc('minute', coalesce(received_at, TIMESTAMP '2024-03-10 06:00:00')) AS minute_start,
       count(*) AS frames,
       coalesce(sum(sent), 0)::BIGINT AS sent_records,
       coalesce(sum(lost), 0)::BIGINT AS lost_elements,
       count(*) FILTER (corrupt OR (frame_type = 'trade' AND data IS NULL)) AS lost_frames
FROM decoded_frames LEFT JOIN elements USING (frame_id) GROUP BY ALL
