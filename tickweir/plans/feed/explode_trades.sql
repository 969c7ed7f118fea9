-- The verdict on each trade element.
-- uses: trade_elements
SELECT frame_id, received_at, pos, fault FROM trade_elements
