SELECT transaction_id,
       min(transaction_id) OVER (
           PARTITION BY product_id, inventory_id, transaction_type, quantity,
                        reference_number, notes, performed_by, created_at) AS original_id,
       inventory_id, transaction_type, quantity
FROM stock_ledger
QUALIFY original_id < transaction_id
