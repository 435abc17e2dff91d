-- A product's available total at the start, without a seq, and after each of its changes.
WITH steps AS (
    SELECT product_id, coalesce(sum(quantity::BIGINT - reserved_quantity), 0) AS moved
    FROM (SELECT product_id FROM products UNION SELECT product_id FROM reorder_points)
    LEFT JOIN (FROM inventory WHERE status = 'AVAILABLE') USING (product_id)
    GROUP BY product_id
    UNION ALL BY NAME
    SELECT DISTINCT product_id, seq, event_ts::TIMESTAMP AS event_ts, op,
           new_quantity::BIGINT - new_reserved AS batch_units,
           coalesce(if(new_status = 'AVAILABLE', new_quantity::BIGINT - new_reserved, 0), 0)
         - coalesce(if(old_status = 'AVAILABLE', old_quantity::BIGINT - old_reserved, 0), 0)
               AS moved
    FROM stock_changes
)
SELECT *, (sum(moved) OVER (PARTITION BY product_id ORDER BY seq NULLS FIRST))::BIGINT AS total
FROM steps
