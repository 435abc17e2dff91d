SELECT product_id,
       count(*) FILTER (batch_units > 0) AS low_alerts,
       count(*) FILTER (batch_units > 0 AND total >= reorder_point) AS false_low,
       count(*) FILTER (batch_units = 0) AS out_alerts,
       count(*) FILTER (batch_units = 0 AND total > 0) AS false_out
FROM ${product_totals} JOIN reorder_points USING (product_id)
WHERE op = 'UPDATE' AND (batch_units = 0 OR (batch_units > 0 AND batch_units < reorder_point))
GROUP BY product_id
