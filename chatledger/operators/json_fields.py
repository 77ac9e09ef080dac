"""Field discovery for JSON documents without a predefined schema."""

import json
from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_FIELD_COUNT_SCHEMA = "field_path string, json_type string, value_cnt bigint"
_JSON_TYPES = {
    dict: "object",
    list: "array",
    str: "string",
    bool: "boolean",
    type(None): "null",
}


def count_json_fields(documents: DataFrame, column: str) -> DataFrame:
    """Count the values in well-formed JSON arrays of objects by ``field_path`` and ``json_type``.

    Paths join keys with ``.`` and mark array elements with ``[]``. The other columns of
    ``documents`` are kept as grouping keys. ``value_cnt`` is a partial count per Arrow batch, so
    callers must sum it.
    """
    group_keys = documents.drop(column)
    schema = StructType([*group_keys.schema, *StructType.fromDDL(_FIELD_COUNT_SCHEMA)])
    arrow_schema = to_arrow_schema(schema)

    # No built-in traverses JSON of unknown depth in one pass. These functions are nested so they
    # are pickled by value, and executors don't need this package installed.
    def iter_field_counts(records: list) -> Iterator[tuple[str, type, int]]:
        stack = [("", records)]
        while stack:
            path, values = stack.pop()
            children = defaultdict(list)
            for value in values:
                if isinstance(value, dict):
                    for key, child in value.items():
                        children[key].append(child)
                elif isinstance(value, list):
                    children[None].extend(value)
            for key, child_values in children.items():
                child_path = f"{path}[]" if key is None else f"{path}.{key}"
                type_counts = Counter(map(type, child_values))
                yield from (
                    (child_path[1:], value_type, count)
                    for value_type, count in type_counts.items()
                )
                if dict in type_counts or list in type_counts:
                    stack.append((child_path, child_values))

    def count_fields_per_batch(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = Counter()
            for row in zip(*batch.columns, strict=True):
                *group_key, json_text = (cell.as_py() for cell in row)
                # Skip integer parsing: only the type matters, and int() rejects very long numbers.
                for path, value_type, count in iter_field_counts(
                    json.loads(json_text, parse_int=len)
                ):
                    # JSON keys can contain escaped lone surrogates, which UTF-8 cannot encode.
                    sanitized_path = path.encode(errors="replace").decode()
                    counts[
                        *group_key,
                        sanitized_path,
                        _JSON_TYPES.get(value_type, "number"),
                    ] += count
            if counts:
                columns = [*map(list, zip(*counts, strict=True)), list(counts.values())]
                yield pa.record_batch(columns, schema=arrow_schema)

    return documents.select(*group_keys.columns, column).mapInArrow(
        count_fields_per_batch, schema
    )
