WITH lives AS (
    SELECT alert_type, severity, created_at::DATE AS raised_on,
           if(is_resolved, greatest(created_at, resolved_at)::DATE, NULL) AS closed_on,
           DATE '2025-01-01' + unnest(range(365))::INTEGER AS backlog_date
    FROM alerts
    WHERE created_at IS NOT NULL AND (NOT is_resolved OR (is_resolved AND resolved_at IS NOT NULL))
)
SELECT backlog_date, alert_type, severity,
       count(*) FILTER (raised_on = backlog_date) AS raised,
       count(*) FILTER (closed_on = backlog_date) AS closed,
       count(*) FILTER (raised_on <= backlog_date AND coalesce(closed_on > backlog_date, true))
           AS open_at_end
FROM lives
GROUP BY ALL
