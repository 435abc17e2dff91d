WITH removed AS (
    FROM stock_ledger SEMI JOIN ${ledger_double_postings} USING (transaction_id)
), remaining AS (
    FROM stock_ledger ANTI JOIN removed USING (transaction_id)
), gaps AS (
    WITH stock_ledger AS (FROM remaining)
    FROM ${ledger_balance_audit} JOIN inventory USING (inventory_id)
)
SELECT transaction_id, 'REMOVED' AS action, product_id, inventory_id, transaction_type,
       quantity::BIGINT AS quantity
FROM removed
UNION ALL
SELECT (SELECT coalesce(max(transaction_id), 0) FROM stock_ledger)
           + row_number() OVER (ORDER BY inventory_id),
       'ADDED', product_id, inventory_id, if(difference > 0, 'RECEIVED', 'SOLD'), abs(difference)
FROM gaps
