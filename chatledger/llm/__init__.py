"""Text preprocessing for LLM training: filtering, deduplication, tokenization and sharding.

Each operator takes and returns DataFrames. Columns added by an operator replace input columns of
the same name, and all other columns pass through unchanged, regardless of their names.
IDs are integers. Nothing outside this package depends on it.
"""
