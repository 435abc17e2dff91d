SELECT a.alert_id, product_id, event_ts::TIMESTAMP AS answered_at, c.resolved_by AS answered_by,
       seq IS NULL AS escalated
FROM alerts a
LEFT JOIN alert_resolutions c
    ON c.alert_id = a.alert_id AND event_ts BETWEEN created_at AND created_at + INTERVAL 720 HOUR
WHERE severity = 'CRITICAL' AND created_at IS NOT NULL AND NOT is_resolved
QUALIFY row_number() OVER (PARTITION BY a.alert_id ORDER BY seq) = 1
