SELECT * REPLACE (resolved_at::TIMESTAMP AS resolved_at, created_at::TIMESTAMP AS created_at)
FROM alerts
QUALIFY row_number() OVER (PARTITION BY alert_type
                           ORDER BY created_at DESC NULLS LAST, alert_id DESC) = 1
