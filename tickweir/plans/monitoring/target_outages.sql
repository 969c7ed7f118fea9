-- Failed scrapes grouped by the next good one.
-- uses: finite_samples
WITH scraped AS (
    SELECT *, min(ts) FILTER (sample_value <> 0) OVER (PARTITION BY series ORDER BY ts DESC) AS recovered_at
    FROM finite_samples WHERE metric = 'up'
)
SELECT series, min(ts) AS down_at, max(ts) AS last_failed_at, count(*) AS failed_scrapes, recovered_at
FROM scraped WHERE sample_value = 0 GROUP BY ALL
