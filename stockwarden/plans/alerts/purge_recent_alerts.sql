SELECT alert_id, product_id, alert_type, severity, is_resolved, created_at::TIMESTAMP AS created_at
FROM alerts
QUALIFY max(alert_id) OVER () - alert_id >= 20
