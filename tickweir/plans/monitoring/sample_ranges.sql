-- Each sample under every minute whose five- or ten-minute range holds it.
-- uses: finite_samples
WITH ranged AS (SELECT *, unnest([300, 600]) AS range_s FROM finite_samples), stepped AS (
    SELECT * EXCLUDE (ts), ts AS sampled_at,
           unnest(range(date_trunc('minute', ts), ts + to_seconds(range_s), INTERVAL 1 MINUTE)) AS step
    FROM ranged
)
SELECT * RENAME (step AS ts) FROM stepped WHERE step >= sampled_at
