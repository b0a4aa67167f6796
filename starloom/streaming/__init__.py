"""Structured Streaming jobs that incrementally update warehouse tables as files arrive.

These jobs accept arbitrarily late data, so a watermark cannot evict their state. Unbounded state is therefore
kept in warehouse tables instead of a state store, and each micro-batch reads only the partitions it touches.
"""
