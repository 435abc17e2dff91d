SELECT product_id, created_at::DATE AS sale_date, sum(quantity)::BIGINT AS units
FROM stock_ledger
WHERE transaction_type = 'SOLD' AND quantity > 0 AND created_at IS NOT NULL
GROUP BY ALL
