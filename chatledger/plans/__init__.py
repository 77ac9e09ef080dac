"""Batch jobs, grouped by subject area.

A function that takes ``(spark, data_dir)`` is a runnable job: it reads the raw tables in
``data_dir`` and returns its result. An adjacent ``.sql`` file of the same name holds the equivalent
DuckDB query, and the tests compare the two results.
"""
