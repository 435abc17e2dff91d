SELECT product_id, sale_date, units,
       (sum(units) OVER (timeline RANGE INTERVAL 6 DAY PRECEDING))::BIGINT AS units_7d,
       (sum(units) OVER (timeline RANGE INTERVAL 27 DAY PRECEDING))::BIGINT AS units_28d,
       (sale_date - lag(sale_date) OVER timeline)::INTEGER AS days_since_last_sale
FROM ${daily_sales}
WINDOW timeline AS (PARTITION BY product_id ORDER BY sale_date)
