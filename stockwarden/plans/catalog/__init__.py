"""Requests to insert, update and delete products."""
