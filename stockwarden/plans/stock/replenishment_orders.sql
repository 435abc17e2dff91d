SELECT product_id, available, reorder_point - available AS shortfall, inbound,
       greatest(shortfall - inbound, 0) AS order_units,
       (order_units * unit_price)::DECIMAL(38, 2) AS order_value,
       coalesce(lead_time_days, 7) AS lead_time_days,
       available < min_stock AS below_safety_stock
FROM ${stock_position}
JOIN ${inbound_units} USING (product_id)
JOIN products USING (product_id)
JOIN reorder_points USING (product_id)
WHERE available < reorder_point
