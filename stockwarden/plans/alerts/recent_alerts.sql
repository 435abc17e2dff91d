SELECT (row_number() OVER (ORDER BY created_at DESC NULLS LAST, alert_id DESC))::INTEGER
           AS list_position,
       * REPLACE (resolved_at::TIMESTAMP AS resolved_at, created_at::TIMESTAMP AS created_at)
FROM alerts
QUALIFY list_position <= 10
