-- Needs a relation `batches`: inventory rows with the `since` seq from which each exists.
WITH RECURSIVE writes AS (
    SELECT u.*, b.inventory_id,
           row_number() OVER (PARTITION BY b.inventory_id ORDER BY u.seq) AS turn
    FROM (SELECT DISTINCT * FROM stock_updates) u
    JOIN batches b ON b.product_id = u.product_id AND lower(b.batch_number) = lower(u.batch_number)
    WHERE coalesce(b.since <= u.seq, true)
), played AS (
    SELECT 0::BIGINT AS turn, NULL::BIGINT AS seq, inventory_id, NULL::TIMESTAMP AS event_ts,
           NULL::BIGINT AS old_quantity, quantity::BIGINT AS new_quantity,
           NULL::INTEGER AS old_reserved, reserved_quantity AS new_reserved,
           NULL::VARCHAR AS old_status, status AS new_status,
           NULL::DATE AS old_count_date, last_physical_count AS new_count_date
    FROM batches
    UNION ALL
    SELECT w.turn, w.seq, w.inventory_id, w.event_ts::TIMESTAMP,
           new_quantity, coalesce(set_quantity, new_quantity) + coalesce(quantity_delta, 0),
           new_reserved, coalesce(set_reserved, new_reserved),
           new_status, coalesce(set_status, new_status),
           new_count_date, coalesce(set_count_date, new_count_date)
    FROM played p JOIN writes w ON w.inventory_id = p.inventory_id AND w.turn = p.turn + 1
)
SELECT * EXCLUDE (turn) FROM played WHERE turn > 0
