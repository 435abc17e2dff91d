SELECT product_id, reorder_id, min_stock, max_stock,
       if(is_summer, round(reorder_point * 0.8)::INTEGER, reorder_point) AS reorder_point,
       if(is_summer, 0.80, seasonal_multiplier)::DECIMAL(3, 2) AS seasonal_multiplier,
       lead_time_days,
       if(is_summer, DATE '2026-01-01', last_review_date) AS last_review_date
FROM reorder_points
LEFT JOIN (SELECT product_id, seasonality = 'SUMMER' AS is_summer FROM products) USING (product_id)
