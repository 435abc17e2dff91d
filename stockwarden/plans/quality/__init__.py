"""Data quality: validating and loading a raw dump, and validating the stored tables."""
