SELECT seq, product_id, 'LOW_STOCK' AS alert_type, 'CRITICAL' AS severity,
       format('LOW STOCK ALERT: {} has only {} units available.', product_name, available)
           AS message,
       format('Immediately reorder {}. Recommended order: {} units.',
              product_name, 2 * reorder_point::BIGINT - available) AS recommended_action,
       created_at
FROM ${described_changes} JOIN reorder_points USING (product_id)
WHERE op = 'UPDATE' AND available > 0 AND available < reorder_point
