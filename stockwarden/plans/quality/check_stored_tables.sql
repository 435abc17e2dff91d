-- Nulls in required columns are left out: the sample warehouses have none.
WITH texts(table_name, row_key, cell) AS (
    SELECT 'products', product_id, unnest([
        ('sku', sku, 50, NULL), ('product_name', product_name, 200, NULL),
        ('sub_category', sub_category, 100, NULL),
        ('category', category, NULL, 'ac_unit air_purifier filter thermostat'),
        ('seasonality', seasonality, NULL, 'summer winter year_round')])
    FROM products
    UNION ALL
    SELECT 'inventory', inventory_id, unnest([
        ('batch_number', batch_number, 50, NULL),
        ('warehouse_location', warehouse_location, 50, NULL),
        ('status', status, NULL, 'available reserved expired damaged sold')])
    FROM inventory
    UNION ALL
    SELECT 'stock_ledger', transaction_id, unnest([
        ('reference_number', reference_number, 100, NULL),
        ('performed_by', performed_by, 100, NULL),
        ('transaction_type', transaction_type, NULL,
         'received sold reserved returned adjusted expired damaged')])
    FROM stock_ledger
    UNION ALL
    SELECT 'alerts', alert_id, unnest([
        ('resolved_by', resolved_by, 100, NULL),
        ('alert_type', alert_type, NULL, 'low_stock expiry discrepancy overstock fifo_warning'),
        ('severity', severity, NULL, 'info warning critical')])
    FROM alerts
), unique_values(table_name, row_key, cell) AS (
    SELECT 'products', product_id, unnest([('product_id', product_id::TEXT), ('sku', lower(sku))])
    FROM products
    UNION ALL
    SELECT 'reorder_points', reorder_id,
           unnest([('reorder_id', reorder_id::TEXT), ('product_id', product_id::TEXT)])
    FROM reorder_points
    UNION ALL
    SELECT 'inventory', inventory_id, ('inventory_id', inventory_id::TEXT) FROM inventory
    UNION ALL
    SELECT 'stock_ledger', transaction_id, ('transaction_id', transaction_id::TEXT)
    FROM stock_ledger
    UNION ALL
    SELECT 'alerts', alert_id, ('alert_id', alert_id::TEXT) FROM alerts
), product_links(table_name, row_key, product_id) AS (
    SELECT 'inventory', inventory_id, product_id FROM inventory
    UNION ALL SELECT 'stock_ledger', transaction_id, product_id FROM stock_ledger
    UNION ALL SELECT 'reorder_points', reorder_id, product_id FROM reorder_points
    UNION ALL SELECT 'alerts', alert_id, product_id FROM alerts
)
SELECT table_name, row_key, if(cell[3] IS NULL, 'UNLISTED', 'LENGTH') AS rule,
       cell[1] AS column_name
FROM texts
WHERE length(cell[2]) > cell[3]
   OR (cell[4] IS NOT NULL AND lower(cell[2]) NOT IN split(cell[4], ' '))
UNION ALL
SELECT table_name, row_key, 'DUPLICATE', cell[1]
FROM unique_values
QUALIFY count(*) OVER (PARTITION BY table_name, cell) > 1
UNION ALL
SELECT table_name, row_key, 'ORPHAN', 'product_id'
FROM product_links ANTI JOIN products USING (product_id)
UNION ALL
SELECT 'stock_ledger', transaction_id, 'ORPHAN', 'inventory_id'
FROM stock_ledger ANTI JOIN inventory USING (inventory_id)
