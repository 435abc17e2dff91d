WITH marked AS (
    SELECT *, created_at > lag(created_at) OVER timeline + INTERVAL 24 HOUR AS starts_anew
    FROM alerts
    WHERE created_at IS NOT NULL
    WINDOW timeline AS (PARTITION BY product_id, alert_type ORDER BY created_at, alert_id)
), numbered AS (
    SELECT *, count(*) FILTER (starts_anew) OVER timeline AS incident
    FROM marked
    WINDOW timeline AS (PARTITION BY product_id, alert_type ORDER BY created_at, alert_id)
)
SELECT first(alert_id ORDER BY created_at, alert_id) AS first_alert_id, product_id, alert_type,
       min(created_at)::TIMESTAMP AS started_at, max(created_at)::TIMESTAMP AS last_seen_at,
       count(*) AS alert_count, count(*) FILTER (severity = 'CRITICAL') AS critical_count,
       count(*) FILTER (NOT is_resolved) AS unresolved
FROM numbered
GROUP BY product_id, alert_type, incident
