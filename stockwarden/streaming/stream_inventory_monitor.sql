WITH effects AS (
    SELECT product_id, 'STOCK' AS kind, quantity AS amount
    FROM ${stream_inventory_upsert} WHERE status = 'AVAILABLE'
    UNION ALL SELECT product_id, 'BOOKING', 0 FROM ${booked_changes}
    UNION ALL SELECT product_id, alert_type, 0 FROM ${change_alerts}
)
SELECT product_id, coalesce(sum(amount), 0)::BIGINT AS on_hand,
       count(*) FILTER (kind = 'BOOKING') AS ledger_rows,
       count(*) FILTER (kind = 'LOW_STOCK') AS stock_alerts,
       count(*) FILTER (kind = 'EXPIRY') AS expiry_alerts,
       count(*) FILTER (kind = 'FIFO_WARNING') AS fifo_alerts,
       count(*) FILTER (kind = 'DISCREPANCY') AS discrepancy_alerts
FROM (SELECT DISTINCT product_id FROM stock_changes) LEFT JOIN effects USING (product_id)
GROUP BY product_id
