SELECT alert_id,
       row_number() OVER (
           ORDER BY coalesce(list_position(['CRITICAL', 'WARNING', 'INFO'], severity), 4),
                    a.created_at DESC NULLS LAST, alert_id DESC) AS queue_position,
       product_id, product_name, sku, alert_type, severity, message, recommended_action,
       a.created_at::TIMESTAMP AS created_at,
       (DATE '2026-01-01' - a.created_at::DATE)::INTEGER AS days_old
FROM alerts a JOIN products USING (product_id)
WHERE NOT is_resolved
