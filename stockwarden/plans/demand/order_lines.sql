SELECT DISTINCT reference_number, product_id
FROM stock_ledger
WHERE transaction_type = 'SOLD' AND reference_number IS NOT NULL
