-- The last sum of the partitions' newest rates.
-- uses: subquery
SELECT 'price_ticks' AS topic, ts, sum(last_rate) AS messages_per_second FROM subquery
WHERE ts BETWEEN TIMESTAMP '2024-03-09 06:00:00' AND TIMESTAMP '2024-03-10 06:00:00'
GROUP BY ts ORDER BY ts DESC LIMIT 1
