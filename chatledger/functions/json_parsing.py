"""JSON parsing with an explicit schema, shared by all loaders."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

_FLOAT_HINT_PATTERN = r'"\s*+:\s*+-?\d++[.eE]'
# From the end of the previous match, consume strings, integers and punctuation, then a float.
_NEXT_FLOAT_PATTERN = (
    r'\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+"|-?\d++(?![.eE]))*+)'
    r"(-?\d++(?:\.\d++)?+(?:[eE][+-]?\d++)?+)"
)


def parse_json(
    text: Column, schema: DataType | str, options: Mapping[str, str] | None = None
) -> Column:
    """Parse JSON like ``from_json``, but preserve numeric literals read into string fields.

    Spark would convert ``12345678.90`` to ``'1.23456789E7'``, so floats are quoted before parsing.
    This project's schemas have no fractional fields that would need them unquoted.
    """
    quoted_json = F.regexp_replace(text, _NEXT_FLOAT_PATTERN, '$1"$2"')
    prepared_json = F.when(text.rlike(_FLOAT_HINT_PATTERN), quoted_json).otherwise(text)
    return F.from_json(prepared_json, schema, options)
