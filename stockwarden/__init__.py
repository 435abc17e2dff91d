"""Warehouse inventory monitoring, alerting and analytics on PySpark."""

__version__ = "0.1.0"
