-- Distinct changes of known products, with what the write-time rules look at.
SELECT c.*, event_ts::TIMESTAMP AS created_at, product_name,
       new_quantity::BIGINT - new_reserved AS available, expiry_date - event_ts::DATE AS days
FROM (SELECT DISTINCT * FROM stock_changes) c JOIN products USING (product_id)
