SELECT count_id, product_id, 'DISCREPANCY' AS alert_type, 'CRITICAL' AS severity,
       alert_message AS message,
       'Immediate investigation required. Check for theft, damage, or misplacement.'
           AS recommended_action,
       counted_at::TIMESTAMP AS created_at
FROM ${reconcile_stock_counts}
JOIN (SELECT DISTINCT count_id, counted_at FROM stock_counts) USING (count_id)
WHERE alert_message IS NOT NULL
