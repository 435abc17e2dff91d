SELECT alert_id FROM alerts WHERE NOT is_resolved ORDER BY alert_id LIMIT 1
