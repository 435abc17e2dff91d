WITH last_sales AS (
    SELECT product_id, max(sale_date) AS last_sold
    FROM ${daily_sales}
    WHERE sale_date < DATE '2026-01-01'
    GROUP BY product_id
)
SELECT p.product_id, on_hand, last_sold, (DATE '2026-01-01' - last_sold)::INTEGER AS idle_days,
       (on_hand * unit_price)::DECIMAL(38, 2) AS tied_up_value,
       (SELECT min(received_date) FROM inventory i
        WHERE i.product_id = p.product_id AND status = 'AVAILABLE' AND quantity > 0)
           AS oldest_received
FROM products p
JOIN ${stock_position} USING (product_id)
LEFT JOIN last_sales USING (product_id)
WHERE on_hand > 0 AND coalesce(idle_days > 180, true)
