"""Readers and writers for input tables, CSV files, archives, documents and stored results."""
