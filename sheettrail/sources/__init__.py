"""Readers and writers for table directories, worksheet pulls and exports, and the store."""
