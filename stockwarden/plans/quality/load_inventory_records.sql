WITH records AS (
    SELECT record_id,
           map(list(column_name), list(CASE
               WHEN is_given THEN content
               WHEN column_name IN ('quantity', 'reserved_quantity') THEN '0'
               WHEN column_name = 'status' THEN 'AVAILABLE'
               WHEN column_name IN ('created_at', 'updated_at') THEN '2026-01-01' END)) AS cell
    FROM ${dump_cells}
    WHERE target_table = 'inventory'
    GROUP BY record_id
)
SELECT record_id, cell['inventory_id']::BIGINT AS inventory_id,
       cell['product_id']::BIGINT AS product_id, cell['batch_number'] AS batch_number,
       cell['manufacturing_date']::DATE AS manufacturing_date,
       cell['expiry_date']::DATE AS expiry_date, cell['quantity']::INTEGER AS quantity,
       cell['reserved_quantity']::INTEGER AS reserved_quantity,
       quantity::BIGINT - reserved_quantity AS available_quantity,
       cell['warehouse_location'] AS warehouse_location,
       cell['received_date']::DATE AS received_date,
       cell['last_physical_count']::DATE AS last_physical_count, upper(cell['status']) AS status,
       cell['created_at']::TIMESTAMP AS created_at, cell['updated_at']::TIMESTAMP AS updated_at
FROM records
