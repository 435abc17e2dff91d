WITH stocked AS (
    SELECT inventory_id, split_part(warehouse_location, '-', 1) AS zone_code,
           (DATE '2026-01-01' - coalesce(last_physical_count, received_date))::INTEGER
               AS days_unchecked,
           (quantity::BIGINT * unit_price)::DECIMAL(38, 2) AS stock_value,
           product_id IN (SELECT product_id FROM alerts
                          WHERE alert_type = 'DISCREPANCY' AND NOT is_resolved) AS suspect
    FROM inventory JOIN products USING (product_id)
    WHERE quantity > 0
)
SELECT *, row_number() OVER (PARTITION BY zone_code
                             ORDER BY suspect DESC, stock_value DESC, inventory_id) AS count_order
FROM stocked
WHERE days_unchecked > 90
