SELECT product_id, 'LOW_STOCK' AS alert_type, 'CRITICAL' AS severity,
       format('LOW STOCK: {} has only {} units available.', product_name, available) AS message,
       format('Order {} units immediately.', reorder_point - available) AS recommended_action
FROM ${stock_position}
JOIN products USING (product_id)
JOIN reorder_points USING (product_id)
WHERE available < reorder_point
