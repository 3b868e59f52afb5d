"""Operators that take and return DataFrames without modifying any stored table."""
