"""Run dates of the sample tables, used as job defaults."""

from datetime import date

# The latest dates in the accumulated raw tables and in the pulled API responses, respectively.
LAST_RAW_DATE = date(2024, 3, 31)
LAST_PULL_DATE = date(2024, 4, 7)
