"""Daily business reports, and the sheets and tables built from configured SQL."""
