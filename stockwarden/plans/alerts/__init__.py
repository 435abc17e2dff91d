"""Stored alerts: work queue, history and maintenance."""
