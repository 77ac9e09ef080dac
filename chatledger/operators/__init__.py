"""Generic DataFrame operators, independent of the user and message models."""
