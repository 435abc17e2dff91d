"""Structured Streaming jobs that apply the batch operators to each delivery of a feed.

What a job remembers about a product lives in tables that are stored together with its output,
not in per-key state. A stateful operator would hand all rows of the busiest product to one task;
the batch operators spread them over the cluster.
"""
