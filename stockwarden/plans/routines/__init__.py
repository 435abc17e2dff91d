"""Daily routines that chain several jobs."""
