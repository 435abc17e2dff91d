-- Every state of every batch: its inventory row, without a seq, and each change's new image.
SELECT inventory_id, NULL::BIGINT AS seq, NULL::TIMESTAMP AS event_ts, product_id, batch_number,
       manufacturing_date, expiry_date, quantity, reserved_quantity, status, last_physical_count
FROM inventory
UNION
SELECT inventory_id, seq, event_ts::TIMESTAMP, product_id, batch_number,
       manufacturing_date, expiry_date, new_quantity, new_reserved, new_status, new_count_date
FROM stock_changes
