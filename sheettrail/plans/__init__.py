"""Predefined jobs and reports, each a function taking a SparkSession and a location.

The location is a directory of Parquet tables or a store (see ``sources.tables``) and is read-only:
a job that writes uses its own scratch store in the cluster's shared directory and returns the
written data. To modify a live store, call the functions in ``jobs`` and ``streaming``.

Each module has a companion ``<module>_sql`` with equivalent DuckDB reference queries for the tests.
"""

from datetime import datetime

# Default timestamp for the rows that jobs write.
DEFAULT_NOW = datetime(2025, 7, 1)
