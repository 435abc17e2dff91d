SELECT product_id, on_hand, on_hand - max_stock AS excess_units,
       (excess_units * unit_price)::DECIMAL(38, 2) AS excess_value,
       (excess_units * weight_kg)::DECIMAL(38, 2) AS excess_kg,
       inbound, coalesce(seasonality = 'SUMMER', false) AS off_season
FROM ${stock_position}
JOIN ${inbound_units} USING (product_id)
JOIN products USING (product_id)
JOIN reorder_points USING (product_id)
WHERE on_hand > max_stock
