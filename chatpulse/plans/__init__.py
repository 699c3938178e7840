"""Batch queries.  Each public query takes ``(spark, data_dir)`` and returns a DataFrame."""
