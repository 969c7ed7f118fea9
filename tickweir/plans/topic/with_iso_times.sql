-- Both times as UTC text, without a fraction on a whole second.
-- uses: stored_ticks
SELECT * REPLACE (replace(strftime(trade_ts, '%Y-%m-%dT%H:%M:%S.%f+00:00'), '.000000', '') AS trade_ts,
                  replace(strftime(received_at, '%Y-%m-%dT%H:%M:%S.%f+00:00'), '.000000', '') AS received_at)
FROM stored_ticks
