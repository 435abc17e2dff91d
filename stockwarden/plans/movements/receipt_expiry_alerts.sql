SELECT * FROM ${received_expired}
UNION ALL SELECT * FROM ${received_near_expiry}
