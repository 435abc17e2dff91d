WITH losses AS (
    SELECT product_id, count(*) AS batches, sum(quantity)::BIGINT AS units,
           coalesce(sum(quantity::BIGINT - reserved_quantity), 0)::BIGINT AS available_lost
    FROM inventory
    WHERE status = 'AVAILABLE' AND quantity > 0 AND expiry_date < DATE '2026-01-01'
    GROUP BY product_id
)
SELECT product_id, batches, units, (units * unit_price)::DECIMAL(38, 2) AS lost_value,
       available AS available_before, available - available_lost AS available_after,
       coalesce(available_after < reorder_point AND available >= reorder_point, false)
           AS becomes_low
FROM losses
JOIN ${stock_position} USING (product_id)
JOIN products USING (product_id)
LEFT JOIN reorder_points USING (product_id)
