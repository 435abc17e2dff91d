WITH late AS (
    SELECT reference_number, inventory_id, i.product_id, batch_number,
           sum(l.quantity)::BIGINT AS late_units, min(l.created_at)::TIMESTAMP AS first_sold_at,
           max(l.created_at::DATE - expiry_date)::INTEGER AS max_days_late
    FROM stock_ledger l JOIN inventory i USING (inventory_id)
    WHERE transaction_type = 'SOLD' AND l.quantity > 0 AND reference_number IS NOT NULL
      AND l.created_at::DATE > expiry_date
    GROUP BY ALL
)
SELECT *, (SELECT coalesce(sum(quantity), 0)::BIGINT
           FROM stock_ledger r
           WHERE transaction_type = 'RETURNED' AND quantity > 0
             AND r.reference_number = late.reference_number
             AND r.inventory_id = late.inventory_id) AS returned_units
FROM late
