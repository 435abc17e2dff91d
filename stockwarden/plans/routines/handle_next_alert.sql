WITH chosen AS (
    SELECT alert_id, product_id
    FROM alerts SEMI JOIN products USING (product_id)
    WHERE NOT is_resolved
    ORDER BY alert_id
    LIMIT 1
), counted AS (
    WITH stock_counts AS (SELECT alert_id AS count_id, product_id, 12 AS physical_count FROM chosen)
    FROM ${reconcile_stock_counts}
)
SELECT count_id AS alert_id, product_id,
       (SELECT count(*) FROM inventory WHERE product_id = c.product_id) AS batch_count,
       (SELECT coalesce(sum(quantity), 0)::BIGINT FROM inventory WHERE product_id = c.product_id)
           AS batch_units,
       system_count, difference, status, alert_message,
       if(difference <> 0, (SELECT max(alert_id) + 1 FROM alerts), NULL) AS new_alert_id,
       TIMESTAMP '2026-01-01' AS resolved_at, 'duty-clerk' AS resolved_by,
       (SELECT count(*) FROM alerts WHERE product_id = c.product_id AND NOT is_resolved)
           - if(difference <> 0, 0, 1) AS open_alerts
FROM counted c
