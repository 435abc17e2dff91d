SELECT p.product_id, coalesce(sum(r.quantity), 0)::BIGINT AS inbound
FROM products p
LEFT JOIN (SELECT DISTINCT * FROM batch_receipts WHERE quantity > 0) r USING (product_id)
GROUP BY p.product_id
