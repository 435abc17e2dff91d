WITH changes AS (
    SELECT DISTINCT * FROM stock_changes
), states AS (
    SELECT *, lead(seq) OVER (PARTITION BY inventory_id ORDER BY seq NULLS FIRST) AS next_seq
    FROM (SELECT NULL::BIGINT AS seq, inventory_id, product_id, manufacturing_date,
                 quantity::BIGINT - reserved_quantity AS available
          FROM inventory
          UNION ALL
          SELECT seq, inventory_id, product_id, manufacturing_date,
                 new_quantity::BIGINT - new_reserved
          FROM changes)
)
SELECT pick.seq, pick.inventory_id, pick.old_quantity::BIGINT - pick.new_quantity AS picked_units,
       count(*) AS skipped_batches, sum(older.available)::BIGINT AS skipped_units,
       min((older.manufacturing_date, older.inventory_id))[2] AS oldest_inventory_id,
       max(pick.manufacturing_date - older.manufacturing_date)::INTEGER AS age_gap_days
FROM changes pick
JOIN states older ON older.product_id = pick.product_id
WHERE pick.op = 'UPDATE' AND pick.expiry_date IS NOT NULL AND pick.new_quantity < pick.old_quantity
  AND older.manufacturing_date < pick.manufacturing_date AND older.available > 0
  AND coalesce(older.seq < pick.seq, true) AND coalesce(older.next_seq >= pick.seq, true)
GROUP BY ALL
