"""Let-binding for column expressions: evaluate once and reuse the value."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` exactly once per row.

    Spark may inline an expression at every reference. That repeats expensive parsing and breaks
    non-deterministic encryption, where each evaluation would produce a different ciphertext.
    """
    return F.transform(F.array(value), body)[0]
