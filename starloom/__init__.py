"""Build, audit, repair and maintain dimensional warehouses on Apache Spark."""

__version__ = "0.1.0"
