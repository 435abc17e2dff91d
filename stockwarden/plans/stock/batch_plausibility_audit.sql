WITH findings AS (
    SELECT inventory_id, product_id, unnest([
        CASE WHEN quantity < 0 THEN 'NEGATIVE_QUANTITY' END,
        CASE WHEN reserved_quantity > greatest(0, quantity) THEN 'OVER_RESERVED' END,
        CASE WHEN reserved_quantity IS NULL THEN 'UNKNOWN_RESERVED' END,
        CASE WHEN manufacturing_date > received_date THEN 'MADE_AFTER_RECEIPT' END,
        CASE WHEN shelf_life_months IS NOT NULL AND expiry_date IS NULL THEN 'MISSING_EXPIRY' END,
        CASE WHEN date_diff('month', manufacturing_date, expiry_date) <> shelf_life_months
             THEN 'SHELF_LIFE_MISMATCH' END,
        CASE WHEN count(*) OVER (PARTITION BY product_id, lower(batch_number)) > 1
             THEN 'SHARED_BATCH_NUMBER' END
    ]) AS finding
    FROM inventory LEFT JOIN products USING (product_id)
)
SELECT inventory_id, finding, product_id FROM findings WHERE finding IS NOT NULL
