"""Iterative graph algorithms built from joins and aggregations over an edge table (src, dst)."""
