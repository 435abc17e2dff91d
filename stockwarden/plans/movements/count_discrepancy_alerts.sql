SELECT seq, product_id, 'DISCREPANCY' AS alert_type, 'CRITICAL' AS severity,
       format('INVENTORY DISCREPANCY: {} System: {}, Physical: {}',
              product_name, old_quantity, new_quantity) AS message,
       'Immediate investigation required. Check for theft or misplacement.' AS recommended_action,
       created_at
FROM ${described_changes}
WHERE op = 'UPDATE' AND new_count_date > coalesce(old_count_date, '-infinity')
  AND abs(new_quantity::BIGINT - old_quantity) > 5
