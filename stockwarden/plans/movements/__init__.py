"""Queued and change data capture (CDC) inventory writes, and their downstream effects."""
