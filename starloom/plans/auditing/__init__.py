"""Data-quality checks, run individually on raw tables or as a suite on a persisted warehouse."""
