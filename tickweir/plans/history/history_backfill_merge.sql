-- Each tick ends up as often as the side with more of it has it.
-- uses: tick_tallies
SELECT make_timestamp(timestamp_ms * 1000)::DATE AS trade_date, symbol, sum(in_history)::BIGINT AS ticks_before,
       sum(greatest(in_topic - in_history, 0))::BIGINT AS ticks_added,
       sum(greatest(in_topic, in_history))::BIGINT AS ticks_after
FROM tick_tallies GROUP BY ALL
