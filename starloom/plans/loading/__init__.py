"""Load the raw tables into the star schema: dimensions first, then the fact table, then the bridge table."""
