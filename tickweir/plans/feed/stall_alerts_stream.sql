-- The service raises the alerts that the batch job finds.
-- uses: stall_alerts
SELECT * FROM stall_alerts
