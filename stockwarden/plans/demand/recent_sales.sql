SELECT product_id, sum(units)::BIGINT AS recent_units
FROM ${daily_sales}
WHERE sale_date BETWEEN DATE '2025-10-03' AND DATE '2025-12-31'
GROUP BY product_id
