WITH own_ids(target_table, own_column, highest) AS (
    SELECT 'products', 'product_id', max(product_id) FROM products
    UNION ALL SELECT 'inventory', 'inventory_id', max(inventory_id) FROM inventory
    UNION ALL SELECT 'stock_ledger', 'transaction_id', max(transaction_id) FROM stock_ledger
    UNION ALL SELECT 'reorder_points', 'reorder_id', max(reorder_id) FROM reorder_points
    UNION ALL SELECT 'alerts', 'alert_id', max(alert_id) FROM alerts
), taken AS (
    SELECT record_id, target_table, coalesce(highest, 0) AS after_id,
           (any_value(identity) FILTER (column_name = own_column))::BIGINT AS source_id,
           (any_value(identity) FILTER (column_name = 'product_id'))::BIGINT AS product,
           (any_value(identity) FILTER (column_name = 'inventory_id'))::BIGINT AS batch,
           any_value(identity) FILTER (column_name = 'sku') AS sku_key
    FROM ${dump_cells} JOIN own_ids USING (target_table)
    WHERE record_id IN (SELECT record_id FROM ${initial_load} WHERE verdict = 'LOADED')
    GROUP BY ALL
), same_products AS (
    SELECT product, min(product_id) AS product_id
    FROM taken JOIN products ON lower(sku) = sku_key
    GROUP BY ALL
), renumbered AS (
    SELECT t.*, CASE target_table WHEN 'products' THEN product_id
                                  WHEN 'reorder_points' THEN reorder_id END AS stored_id,
           coalesce(stored_id, after_id + row_number() OVER (
               PARTITION BY target_table, stored_id IS NULL ORDER BY source_id)) AS new_id
    FROM taken t LEFT JOIN same_products USING (product) LEFT JOIN reorder_points USING (product_id)
)
SELECT r.record_id, r.target_table, r.source_id,
       if(r.stored_id IS NULL, 'ADDED', 'MATCHED') AS outcome, r.new_id,
       p.new_id AS new_product_id, b.new_id AS new_inventory_id
FROM renumbered r
JOIN renumbered p ON p.target_table = 'products' AND p.source_id = r.product
LEFT JOIN renumbered b ON b.target_table = 'inventory' AND b.source_id = r.batch
