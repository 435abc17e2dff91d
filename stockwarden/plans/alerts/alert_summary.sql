SELECT alert_type, severity,
       coalesce(list_position(['CRITICAL', 'WARNING', 'INFO'], severity), 4) AS severity_rank,
       count(*) AS alert_count, count(*) FILTER (NOT is_resolved) AS unresolved
FROM alerts
GROUP BY ALL
