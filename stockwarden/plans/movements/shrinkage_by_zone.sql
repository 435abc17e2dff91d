WITH counts AS (
    SELECT DISTINCT *, old_quantity::BIGINT - new_quantity AS lost
    FROM stock_changes
    WHERE op = 'UPDATE' AND old_quantity IS NOT NULL
      AND new_count_date > coalesce(old_count_date, '-infinity')
)
SELECT if(i.inventory_id IS NULL, 'UNKNOWN', split_part(warehouse_location, '-', 1)) AS zone_code,
       date_trunc('month', new_count_date)::DATE AS count_month,
       count(*) AS counts_made, count(*) FILTER (abs(lost) > 5) AS discrepancies,
       sum(greatest(lost, 0))::BIGINT AS units_lost, sum(greatest(-lost, 0))::BIGINT AS units_found,
       sum(lost * coalesce(unit_price, 0))::DECIMAL(38, 2) AS net_loss_value
FROM counts c
LEFT JOIN inventory i ON i.inventory_id = c.inventory_id
LEFT JOIN products p ON p.product_id = c.product_id
GROUP BY ALL
