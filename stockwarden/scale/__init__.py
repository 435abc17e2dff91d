"""Skew-tolerant primitives for data in which a single key holds a large share of all rows."""
