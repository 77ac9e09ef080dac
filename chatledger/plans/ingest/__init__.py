"""Ingestion jobs that turn raw JSON into published tables."""
