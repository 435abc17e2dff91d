WITH clock AS (SELECT DATE '2026-01-01' AS today)
SELECT * FROM ${stock_expiry_alerts} WHERE severity = 'CRITICAL'
