"""Schema definitions and I/O for the warehouse tables."""
