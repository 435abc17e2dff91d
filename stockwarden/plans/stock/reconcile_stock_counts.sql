WITH compared AS (
    SELECT DISTINCT count_id, c.product_id, product_name, physical_count,
           (SELECT coalesce(sum(quantity::BIGINT - reserved_quantity), 0)::BIGINT
            FROM inventory i
            WHERE i.product_id = c.product_id AND status = 'AVAILABLE') AS system_count
    FROM stock_counts c LEFT JOIN products p ON p.product_id = c.product_id
)
SELECT count_id, product_id, product_name, system_count, physical_count,
       if(is_off, system_count - physical_count, 0) AS difference,
       if(is_off, 'DISCREPANCY_DETECTED', 'RECONCILED') AS status,
       if(is_off, format('INVENTORY DISCREPANCY: {} System: {}, Physical: {}',
                         product_name, system_count, physical_count), NULL) AS alert_message
FROM (SELECT *, abs(system_count - physical_count) > 5 AS is_off FROM compared)
