"""Data sinks: configured outputs, date-partitioned archives and tables that support upserts."""
