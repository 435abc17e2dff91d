WITH balances AS (
    SELECT inventory_id, count(*) AS entries,
           sum(CASE WHEN transaction_type IN ('RECEIVED', 'RETURNED') THEN 1
                    WHEN transaction_type IN ('SOLD', 'EXPIRED', 'DAMAGED') THEN -1
                    ELSE 0 END * quantity::BIGINT)::BIGINT AS balance
    FROM stock_ledger
    GROUP BY inventory_id
)
SELECT inventory_id, quantity AS stored_quantity, coalesce(balance, 0) AS ledger_balance,
       coalesce(entries, 0) AS ledger_rows, coalesce(quantity, 0) - ledger_balance AS difference
FROM inventory FULL JOIN balances USING (inventory_id)
WHERE difference <> 0
