-- Matches and surpluses by hour of arrival.
-- uses: tick_tallies
SELECT date_trunc('hour', received_at) AS hour_start, sum(least(in_topic, in_history))::BIGINT AS matched_ticks,
       sum(greatest(in_topic - in_history, 0))::BIGINT AS only_in_topic,
       sum(greatest(in_history - in_topic, 0))::BIGINT AS only_in_history
FROM tick_tallies GROUP BY ALL
