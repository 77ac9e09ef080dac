"""Data quality checks for feeds, users and messages."""
