"""Spark jobs for the user, subscription and message data of a messaging service."""

__version__ = "0.1.0"
