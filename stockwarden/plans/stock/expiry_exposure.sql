SELECT product_id,
       sum(if(days < 0, quantity, 0))::BIGINT AS expired_units,
       sum(if(days = 0, quantity, 0))::BIGINT AS today_units,
       sum(if(days BETWEEN 1 AND 60, quantity, 0))::BIGINT AS near_units,
       sum(if(days > 60, quantity, 0))::BIGINT AS later_units,
       sum(if(days <= 60, quantity::BIGINT * unit_price, 0))::DECIMAL(38, 2) AS value_at_risk,
       min(expiry_date) FILTER (days >= 0) AS next_expiry
FROM (SELECT *, expiry_date - DATE '2026-01-01' AS days FROM inventory)
JOIN products USING (product_id)
WHERE status = 'AVAILABLE' AND quantity > 0 AND days IS NOT NULL
GROUP BY product_id
