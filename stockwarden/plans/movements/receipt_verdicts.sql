SELECT DISTINCT *,
       CASE WHEN product_id IS NULL OR batch_number IS NULL OR manufacturing_date IS NULL
                 OR quantity IS NULL OR warehouse_location IS NULL OR received_date IS NULL
                 THEN 'REQUIRED'
            WHEN length(batch_number) > 50 OR length(warehouse_location) > 50 THEN 'DOMAIN'
            WHEN product_id NOT IN (SELECT product_id FROM products) THEN 'ORPHAN'
            ELSE 'ACCEPTED'
       END AS verdict
FROM batch_receipts
