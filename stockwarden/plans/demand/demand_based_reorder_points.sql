WITH spread AS (
    SELECT product_id, reorder_point, greatest(coalesce(lead_time_days, 7), 0) AS lead_days,
           avg(coalesce(units, 0)) AS mean_daily, stddev_samp(coalesce(units, 0)) AS sd_daily
    FROM (SELECT *, DATE '2025-01-01' + unnest(range(365))::INTEGER AS sale_date
          FROM reorder_points)
    LEFT JOIN ${daily_sales} USING (product_id, sale_date)
    GROUP BY ALL
)
SELECT product_id, mean_daily, sd_daily, 1.65 * sd_daily * sqrt(lead_days) AS safety_stock,
       mean_daily * lead_days + safety_stock AS proposed_point, reorder_point AS current_point
FROM spread
