SELECT * FROM ${fifo_violation_alerts}
