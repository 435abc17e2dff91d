SELECT seq, product_id, 'EXPIRY' AS alert_type, 'CRITICAL' AS severity,
       format('EXPIRED: {} (Batch: {}) expired on {}', product_name, batch_number, expiry_date)
           AS message,
       'Remove this batch immediately. Dispose properly.' AS recommended_action,
       created_at
FROM ${described_changes}
WHERE op = 'INSERT' AND days < 0
