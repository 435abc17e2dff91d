SELECT seq, product_id, 'LOW_STOCK' AS alert_type, 'CRITICAL' AS severity,
       format('OUT OF STOCK: {} is completely depleted!', product_name) AS message,
       format('URGENT: Place emergency order for {}', product_name) AS recommended_action,
       created_at
FROM ${described_changes}
WHERE op = 'UPDATE' AND available = 0
