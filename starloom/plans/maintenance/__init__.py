"""Warehouse-wide maintenance jobs: load window rolls, dimension member consolidation and salary type migration."""
