"""Warehouse business logic, implemented as DataFrame transformations.

Operators do not read or write tables. Those that take a feed accept it raw, including
out-of-order and duplicate records.
"""
