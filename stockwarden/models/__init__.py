"""Models trained on historical warehouse data. Training and scoring both run on the cluster."""
