WITH findings AS (
    SELECT *, unnest([
        CASE WHEN reorder_point IS NULL THEN 'NO_THRESHOLDS' END,
        CASE WHEN reorder_point <= 0 THEN 'NEVER_REORDERS' END,
        CASE WHEN reorder_point < min_stock THEN 'REORDERS_BELOW_SAFETY_STOCK' END,
        CASE WHEN reorder_point > max_stock THEN 'REORDERS_ABOVE_CAPACITY' END,
        CASE WHEN min_stock > max_stock THEN 'SAFETY_STOCK_ABOVE_CAPACITY' END
    ]) AS finding
    FROM ${stock_position} LEFT JOIN reorder_points USING (product_id)
)
SELECT product_id, finding, min_stock, reorder_point, max_stock, available
FROM findings
WHERE finding IS NOT NULL
