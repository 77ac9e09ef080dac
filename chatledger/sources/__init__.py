"""Readers for the raw tables and the JSON feeds, all with explicit schemas."""
