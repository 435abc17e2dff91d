WITH named AS (
    SELECT product_id,
           product_id NOT IN (
               SELECT product_id FROM stock_ledger
               UNION
               SELECT i.product_id FROM inventory i JOIN stock_ledger USING (inventory_id)) AS goes
    FROM products
    WHERE lower(sku) IN (SELECT lower(sku) FROM catalog_requests WHERE op = 'DELETE')
)
SELECT product_id, if(goes, 'DELETED', 'BLOCKED') AS outcome,
       (SELECT count(*) FROM inventory t WHERE goes AND t.product_id = n.product_id)
           AS batches_removed,
       (SELECT count(*) FROM reorder_points t WHERE goes AND t.product_id = n.product_id)
           AS reorder_rows_removed,
       (SELECT count(*) FROM alerts t WHERE goes AND t.product_id = n.product_id) AS alerts_removed
FROM named n
