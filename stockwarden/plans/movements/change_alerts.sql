WITH raised AS (
    SELECT 1 AS turn, * FROM ${fifo_violation_alerts}
    UNION ALL SELECT 2, * FROM ${batch_stock_alerts}
    UNION ALL SELECT 3, * FROM ${count_discrepancy_alerts}
    UNION ALL SELECT 4, * FROM ${receipt_expiry_alerts}
)
SELECT (SELECT coalesce(max(alert_id), 0) FROM alerts)
           + row_number() OVER (ORDER BY seq, turn) AS alert_id,
       * EXCLUDE (turn)
FROM raised
