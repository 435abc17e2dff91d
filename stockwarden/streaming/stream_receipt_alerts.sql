SELECT * FROM ${receipt_expiry_alerts}
