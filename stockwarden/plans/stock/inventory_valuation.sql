SELECT ['DETAIL', 'ZONE', 'CATEGORY', 'TOTAL'][grouping(zone_name, kind) + 1] AS grain,
       coalesce(zone_name, 'ALL') AS zone_code, coalesce(kind, 'ALL') AS category,
       count(*) AS batches, sum(quantity)::BIGINT AS units,
       sum(quantity::BIGINT * unit_price)::DECIMAL(38, 2) AS stock_value,
       sum(coalesce(reserved_quantity, 0)::BIGINT * unit_price)::DECIMAL(38, 2) AS reserved_value,
       sum(quantity * (DATE '2026-01-01' - received_date)) / sum(quantity) AS mean_age_days
FROM (SELECT *, split_part(warehouse_location, '-', 1) AS zone_name FROM inventory)
JOIN (SELECT product_id, unit_price, category AS kind FROM products) USING (product_id)
WHERE status = 'AVAILABLE' AND quantity > 0
GROUP BY CUBE (zone_name, kind)
HAVING count(*) > 0
