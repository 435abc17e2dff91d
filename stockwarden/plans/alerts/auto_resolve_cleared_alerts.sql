WITH measured AS (
    SELECT alert_id, product_id, alert_type,
           (SELECT coalesce(sum(CASE a.alert_type
                       WHEN 'LOW_STOCK' THEN quantity::BIGINT - reserved_quantity
                       WHEN 'OVERSTOCK' THEN quantity
                       ELSE (quantity > 0 AND expiry_date <= DATE '2026-03-02')::INTEGER
                   END), 0)::BIGINT
            FROM inventory i
            WHERE i.product_id = a.product_id AND status = 'AVAILABLE') AS current_value
    FROM alerts a
    WHERE NOT is_resolved
)
SELECT measured.*
FROM measured LEFT JOIN reorder_points USING (product_id)
WHERE (alert_type = 'LOW_STOCK' AND current_value >= reorder_point)
   OR (alert_type = 'OVERSTOCK' AND current_value <= max_stock)
   OR (alert_type = 'EXPIRY' AND current_value = 0)
