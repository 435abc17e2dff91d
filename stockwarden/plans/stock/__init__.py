"""Jobs and reports on current stock: position, health, valuation, counts and thresholds."""
