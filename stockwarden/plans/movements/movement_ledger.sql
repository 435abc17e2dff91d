SELECT (SELECT coalesce(max(transaction_id), 0) FROM stock_ledger)
           + row_number() OVER (ORDER BY seq) AS transaction_id,
       *
FROM ${booked_changes}
