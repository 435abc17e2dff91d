"""Demand, sales velocity and market basket analysis."""
