WITH latest AS (
    SELECT * FROM ${batch_states}
    QUALIFY row_number() OVER (PARTITION BY inventory_id ORDER BY seq DESC NULLS LAST) = 1
), altered AS (
    SELECT inventory_id, arg_max(event_ts, seq) AS altered_at
    FROM stock_changes
    WHERE op = 'INSERT' OR (old_quantity, old_reserved, old_status, old_count_date)
          IS DISTINCT FROM (new_quantity, new_reserved, new_status, new_count_date)
    GROUP BY inventory_id
)
SELECT inventory_id, product_id, batch_number, manufacturing_date, expiry_date, quantity,
       reserved_quantity, quantity::BIGINT - reserved_quantity AS available_quantity,
       warehouse_location, status, last_physical_count,
       coalesce(altered_at, updated_at)::TIMESTAMP AS updated_at
FROM latest
LEFT JOIN (SELECT inventory_id, warehouse_location, updated_at FROM inventory) USING (inventory_id)
LEFT JOIN altered USING (inventory_id)
