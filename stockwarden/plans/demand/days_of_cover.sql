SELECT product_id, available, coalesce(recent_units, 0) AS sold_units,
       90 * greatest(available, 0) / recent_units AS cover_days,
       coalesce(cover_days < coalesce(lead_time_days, 7), false) AS runs_out_first
FROM ${stock_position}
LEFT JOIN ${recent_sales} USING (product_id)
LEFT JOIN reorder_points USING (product_id)
