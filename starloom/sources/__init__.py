"""Read raw tables, and write and publish warehouse tables."""
