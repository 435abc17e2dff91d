-- Needs a one-row relation `clock` that gives `today`.
SELECT inventory_id, product_id, 'EXPIRY' AS alert_type,
       if(days < 0, 'CRITICAL', 'WARNING') AS severity,
       if(days < 0,
          format('EXPIRED: {} (Batch: {}) expired on {}.', product_name, batch_number, expiry_date),
          format('NEARING EXPIRY: {} (Batch: {}) expires in {} days.',
                 product_name, batch_number, days)) AS message,
       if(days < 0,
          'Remove from inventory immediately. Dispose properly.',
          'Priority sale needed. Consider markdown.') AS recommended_action
FROM (SELECT *, expiry_date - (SELECT today FROM clock) AS days FROM inventory)
JOIN products USING (product_id)
WHERE status = 'AVAILABLE' AND quantity > 0 AND days <= 60 AND days <> 0
