SELECT seq, product_id, inventory_id,
       ['SOLD', 'ADJUSTED', 'RECEIVED'][sign(moved) + 2] AS transaction_type,
       abs(moved) AS quantity,
       strftime(event_ts::TIMESTAMP, 'AUTO-%Y%m%d%H%M%S') AS reference_number,
       format('Auto-log for batch: {}', batch_number) AS notes,
       'SYSTEM' AS performed_by, event_ts::TIMESTAMP AS created_at
FROM (SELECT DISTINCT *, new_quantity::BIGINT - old_quantity AS moved FROM stock_changes)
WHERE op = 'UPDATE' AND moved IS NOT NULL AND (moved <> 0 OR old_status <> new_status)
