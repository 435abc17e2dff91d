WITH RECURSIVE queue AS (
    SELECT inventory_id, product_id, available,
           coalesce(recent_units, 0) * greatest(expiry_date - DATE '2026-01-01', 0) // 90 AS demand,
           row_number() OVER (PARTITION BY product_id
                              ORDER BY manufacturing_date, inventory_id) AS turn
    FROM (SELECT *, quantity::BIGINT - reserved_quantity AS available FROM inventory)
    LEFT JOIN ${recent_sales} USING (product_id)
    WHERE status = 'AVAILABLE' AND expiry_date IS NOT NULL AND available > 0
), served AS (
    SELECT DISTINCT product_id, 0::BIGINT AS turn, 0::BIGINT AS earlier, 0::BIGINT AS sold
    FROM queue
    UNION ALL
    SELECT q.product_id, q.turn, earlier + sold,
           least(greatest(demand - earlier - sold, 0), available)
    FROM served s JOIN queue q ON q.product_id = s.product_id AND q.turn = s.turn + 1
)
SELECT inventory_id, product_id, available, demand AS demand_by_expiry,
       sold AS projected_sold, available - sold AS projected_waste
FROM queue JOIN served USING (product_id, turn)
