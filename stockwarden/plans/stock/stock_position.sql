SELECT p.product_id,
       count(i.inventory_id) AS live_batches,
       coalesce(sum(i.quantity), 0)::BIGINT AS on_hand,
       coalesce(sum(i.quantity::BIGINT - i.reserved_quantity), 0)::BIGINT AS available
FROM products p
LEFT JOIN inventory i ON i.product_id = p.product_id AND i.status = 'AVAILABLE'
GROUP BY p.product_id
