SELECT * FROM ${batch_stock_alerts}
UNION ALL SELECT * FROM ${count_discrepancy_alerts}
