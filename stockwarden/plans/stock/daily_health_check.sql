WITH raised AS (
    SELECT 1 AS rule_no, * FROM ${low_stock}
    UNION ALL BY NAME SELECT 2 AS rule_no, * FROM ${near_expiry}
    UNION ALL BY NAME SELECT 3 AS rule_no, * FROM ${expired_stock}
    UNION ALL BY NAME SELECT 4 AS rule_no, * FROM ${seasonal_overstock}
)
SELECT (SELECT coalesce(max(alert_id), 0) FROM alerts)
           + row_number() OVER (ORDER BY rule_no, product_id, inventory_id) AS alert_id,
       product_id, alert_type, severity, message, recommended_action
FROM raised
