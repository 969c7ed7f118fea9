-- The correlation of each two symbols over their shared hours.
-- uses: hourly_returns
SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, count(*) AS shared_hours,
       if(count(DISTINCT a.log_return) > 1 AND count(DISTINCT b.log_return) > 1,
          corr(a.log_return, b.log_return), NULL) AS correlation
FROM hourly_returns a JOIN hourly_returns b ON a.hour_start = b.hour_start AND a.symbol < b.symbol
GROUP BY ALL HAVING count(*) >= 24
