SELECT seq, product_id, 'FIFO_WARNING' AS alert_type, 'WARNING' AS severity,
       format('FIFO VIOLATION: Newer batch of {} (Batch: {}) being picked before older stock',
              product_name, batch_number) AS message,
       'Retrieve from older batches first. Check warehouse location.' AS recommended_action,
       created_at
FROM ${described_changes}
WHERE seq IN (SELECT seq FROM ${fifo_skipped_stock})
