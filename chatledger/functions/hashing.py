"""Row hashing, for comparing rows without shuffling their full contents."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def row_hash(*columns: Column | str) -> Column:
    """Return a null-safe 64-bit hash of the columns, for comparing small groups of rows.

    Spark's built-in hash skips nulls, so ``(null, 'a')`` and ``('a', null)`` would collide.
    """
    return F.xxhash64(
        *(part for column in columns for part in (F.isnull(column), column))
    )
