SELECT seq, product_id, 'EXPIRY' AS alert_type, 'WARNING' AS severity,
       format('NEARING EXPIRY: {} (Batch: {}) expires in {} days', product_name, batch_number, days)
           AS message,
       'Prioritize this batch for sale. Consider discount promotion.' AS recommended_action,
       created_at
FROM ${described_changes}
WHERE op = 'INSERT' AND days BETWEEN 1 AND 60
