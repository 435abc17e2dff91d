SELECT seq, product_id, event_ts, if(total < reorder_point, 'FELL', 'RECOVERED') AS crossing,
       total AS available
FROM ${product_totals} JOIN reorder_points USING (product_id)
WHERE seq IS NOT NULL AND (total < reorder_point) <> (total - moved < reorder_point)
