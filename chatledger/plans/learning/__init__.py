"""Machine learning models trained on user and message data."""
