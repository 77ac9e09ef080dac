"""Structured Streaming versions of the ingestion and reporting jobs.

Each job is a `StreamJob`: ``writer(stream)`` returns a writer that can start with any trigger, and
``result()`` reads the output written so far. Rows can arrive weeks late and clocks can be skewed,
so no job sets a watermark; late rows update the stored result instead of being dropped.

Functions that take ``(spark, data_dir)`` replay the raw tables through a job. The ``.sql`` file of
the same name holds the DuckDB reference query for the final result.
"""
