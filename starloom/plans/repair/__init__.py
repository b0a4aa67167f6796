"""Remove same-day duplicates from a stored warehouse and flag reposts."""
