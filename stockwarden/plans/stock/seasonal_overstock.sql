SELECT product_id, 'OVERSTOCK' AS alert_type, 'WARNING' AS severity,
       format('OVERSTOCK: {} has {} units in storage.', product_name, on_hand) AS message,
       'Review storage costs. Consider promotions or reduce future orders.' AS recommended_action
FROM ${stock_position}
JOIN products USING (product_id)
JOIN reorder_points USING (product_id)
WHERE seasonality = 'SUMMER' AND on_hand > max_stock
