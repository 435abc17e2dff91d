WITH latest AS (
    SELECT DISTINCT product_id, count_id, physical_count
    FROM stock_counts
    WHERE physical_count >= 0
    QUALIFY rank() OVER (PARTITION BY product_id ORDER BY counted_at DESC, count_id DESC) = 1
), batches AS (
    SELECT inventory_id, product_id, count_id, quantity, unit_price,
           quantity::BIGINT - reserved_quantity AS units,
           physical_count - sum(units) OVER (PARTITION BY product_id) AS gap,
           sum(greatest(units, 0)) OVER oldest_first AS offered_so_far,
           lead(inventory_id) OVER oldest_first IS NULL AS is_last
    FROM inventory JOIN latest USING (product_id) JOIN products USING (product_id)
    WHERE status = 'AVAILABLE' AND reserved_quantity IS NOT NULL
    WINDOW oldest_first AS (PARTITION BY product_id ORDER BY manufacturing_date, inventory_id)
), moves AS (
    SELECT *, CASE WHEN gap > 0 THEN if(is_last, gap, 0)
                   ELSE least(offered_so_far - greatest(units, 0), -gap)
                      - least(offered_so_far, -gap) END::BIGINT AS moved
    FROM batches
    WHERE abs(gap) > 5
)
SELECT inventory_id, product_id, count_id, quantity AS old_quantity,
       quantity + moved AS new_quantity, (moved * unit_price)::DECIMAL(38, 2) AS value_change
FROM moves
WHERE moved <> 0
