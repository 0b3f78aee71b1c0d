"""Readers and writers for source tables, CSV files and responses, stored tables and databases."""
