"""Batch jobs. Each takes a session and a folder of input tables and returns its result.

A job that stores something takes an ``output_dir``; without one it uses a new folder in the
cluster's shared folder. The files in ``sql/`` restate the results independently, in DuckDB's SQL.
"""
