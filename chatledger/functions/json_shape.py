"""Strict validation that an entire string is JSON with a given structure.

Spark's JSON functions stop after the first value and ignore trailing content. To detect it, the
input is wrapped in an array with a sentinel as the second element: if parsing returns exactly these
two elements, the input was a single complete value. The parser skips fields without converting them.
"""

from uuid import uuid4

from pyspark.sql import Column
from pyspark.sql import functions as F

from chatledger.functions.binding import let

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# Use a random value so that the input cannot spoof the sentinel.
_SENTINEL_VALUE = uuid4().hex
_SENTINEL_JSON = f'{{"_end_of_text":"{_SENTINEL_VALUE}"}}'
_SENTINEL_SCHEMA = "struct<_end_of_text: string>"


def _parse_with_sentinel(text: Column, sentinel: str, element_schema: str) -> Column:
    return F.from_json(
        F.concat(F.lit("["), text, F.lit(f",{sentinel}]")),
        f"array<{element_schema}>",
        _STRICT_JSON_OPTIONS,
    )


def is_json_object(text: Column) -> Column:
    """Check whether ``text`` is exactly one well-formed JSON object. The result is never null."""

    def is_single_object(parsed: Column) -> Column:
        has_sentinel = F.get(parsed, 1)["_end_of_text"].eqNullSafe(_SENTINEL_VALUE)
        return has_sentinel & (F.size(parsed) == 2) & F.get(parsed, 0).isNotNull()

    return let(
        _parse_with_sentinel(text, _SENTINEL_JSON, _SENTINEL_SCHEMA), is_single_object
    )


def json_object_count(text: Column) -> Column:
    """Return the length of a well-formed JSON array of objects, or null for any other input."""

    def count_objects(parsed: Column) -> Column:
        has_sentinel = F.get(F.get(parsed, 1), 0)["_end_of_text"].eqNullSafe(
            _SENTINEL_VALUE
        )
        objects = F.get(parsed, 0)
        is_valid = (
            has_sentinel
            & (F.size(parsed) == 2)
            & F.forall(objects, lambda item: item.isNotNull())
        )
        return F.when(is_valid, F.size(objects))

    return let(
        _parse_with_sentinel(text, f"[{_SENTINEL_JSON}]", f"array<{_SENTINEL_SCHEMA}>"),
        count_objects,
    )
