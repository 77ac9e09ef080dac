"""Encrypted copies, key rotation, erasure, data export and re-identification risk."""
