"""Reporting plans: dashboard tables and skill demand analysis."""
