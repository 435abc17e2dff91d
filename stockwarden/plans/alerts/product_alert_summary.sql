SELECT product_id, product_name,
       count(*) AS total_alerts, count(*) FILTER (NOT is_resolved) AS unresolved,
       row_number() OVER (ORDER BY count(*) DESC, product_id) AS list_position
FROM alerts JOIN products USING (product_id)
GROUP BY product_id, product_name
