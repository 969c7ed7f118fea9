-- Every tick as its six published fields.
-- uses: project_ticks
SELECT replace(strftime(trade_ts, '%Y-%m-%dT%H:%M:%S.%f+00:00'), '.000000', '') AS "timestamp",
       timestamp_ms, symbol, price, volume,
       replace(strftime(received_at, '%Y-%m-%dT%H:%M:%S.%f+00:00'), '.000000', '') AS received_at
FROM project_ticks
