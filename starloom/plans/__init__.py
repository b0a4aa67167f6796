"""The job-postings warehouse: its schema, and the jobs that explore, load, audit, repair and maintain it.

A function that takes ``(spark, source_dir)`` is a standalone job: it reads the raw tables in that directory and
returns its result. Jobs that write data also accept ``warehouse_dir``, which defaults to a new warehouse in the
shared scratch directory.
"""
