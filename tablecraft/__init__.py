"""PySpark jobs that build data lake zones, warehouses, reports and models from raw tables."""

__version__ = "0.1.0"
