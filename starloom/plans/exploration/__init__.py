"""Profile the raw tables before designing or loading a warehouse."""
