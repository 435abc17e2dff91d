WITH outcomes AS (
    SELECT inventory_id, arg_max(c, seq) AS latest,
           arg_max(event_ts, seq) FILTER (
               (old_quantity, old_reserved, old_status, old_count_date) IS DISTINCT FROM
               (new_quantity, new_reserved, new_status, new_count_date)) AS altered_at,
           count(*) FILTER (old_quantity <> new_quantity OR old_status <> new_status) AS booked
    FROM ${derive_changes} c
    GROUP BY inventory_id
), merged AS (
    SELECT inventory_id, product_id, coalesce(latest.new_quantity, quantity) AS quantity,
           coalesce(latest.new_reserved, reserved_quantity) AS reserved_quantity,
           coalesce(latest.new_status, status) AS status,
           coalesce(latest.new_count_date, last_physical_count) AS last_physical_count,
           coalesce(altered_at, updated_at::TIMESTAMP) AS updated_at,
           coalesce(booked, 0) AS ledger_rows
    FROM inventory LEFT JOIN outcomes USING (inventory_id)
)
SELECT inventory_id, product_id, quantity, reserved_quantity,
       quantity - reserved_quantity AS available_quantity,
       status, last_physical_count, updated_at, ledger_rows
FROM merged
