WITH earlier AS (
    FROM stock_changes WHERE event_ts::DATE < DATE '2026-02-01'
), merged AS (
    WITH stock_changes AS (FROM earlier)
    FROM ${merge_change_feed}
), origins AS (
    SELECT inventory_id, received_date, created_at FROM inventory
    UNION ALL
    SELECT inventory_id, min(event_ts)::DATE, min(event_ts)
    FROM earlier ANTI JOIN inventory USING (inventory_id)
    GROUP BY inventory_id
)
SELECT inventory_id, product_id, batch_number, manufacturing_date, expiry_date, quantity,
       reserved_quantity, available_quantity, warehouse_location, received_date,
       last_physical_count, status, created_at::TIMESTAMP AS created_at, updated_at
FROM merged JOIN origins USING (inventory_id)
