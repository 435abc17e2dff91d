SELECT inventory_id, product_id, batch_number, manufacturing_date, expiry_date, quantity,
       reserved_quantity, quantity::BIGINT - reserved_quantity AS available_quantity,
       warehouse_location, received_date, last_physical_count, status,
       created_at::TIMESTAMP AS created_at, updated_at::TIMESTAMP AS updated_at
FROM inventory
WHERE product_id IN (SELECT product_id FROM stock_counts)
