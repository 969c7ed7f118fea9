-- The extreme closes of each pair and minute across venues.
-- uses: priced_ticks
WITH closes AS (
    SELECT base_asset, quote_asset, venue, date_trunc('minute', trade_ts) AS minute_start,
           last(price ORDER BY trade_ts, received_at, price) AS close
    FROM priced_ticks JOIN instruments USING (symbol) GROUP BY ALL
)
SELECT base_asset, quote_asset, minute_start, count(*) AS venues,
       first(venue ORDER BY close, venue) AS low_venue, min(close) AS low_price,
       first(venue ORDER BY close DESC, venue) AS high_venue, max(close) AS high_price,
       (max(close) - min(close)) / min(close) AS spread
FROM closes GROUP BY ALL HAVING count(*) > 1
