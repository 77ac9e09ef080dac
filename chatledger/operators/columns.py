"""Helpers for renaming, parsing and flattening columns. None of them triggers a shuffle."""

import re
from collections.abc import Callable
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructField, StructType

from chatledger.functions.times import parse_instant


def snake_case(name: str) -> str:
    """Convert a name to snake case, e.g. ``zipCode`` to ``zip_code``."""
    return re.sub(r"(?<=[a-z0-9])(?=[A-Z])", "_", name).lower()


def camel_case(name: str) -> str:
    """Convert a name to camel case, e.g. ``zip_code`` to ``zipCode``."""
    return re.sub(r"(?<=[a-z0-9])_([a-z])", lambda match: match[1].upper(), name)


def quote_identifier(name: str) -> str:
    """Quote a column name with backticks so Spark reads it literally, including any dots."""
    return "`" + name.replace("`", "``") + "`"


def rename_fields(df: DataFrame, rename: Callable[[str], str]) -> DataFrame:
    """Apply ``rename`` to every column and, recursively, to all nested struct fields."""

    def rename_nested(data_type: DataType) -> DataType:
        if isinstance(data_type, StructType):
            return StructType(
                [
                    StructField(rename(f.name), rename_nested(f.dataType))
                    for f in data_type
                ]
            )
        return (
            ArrayType(rename_nested(data_type.elementType))
            if isinstance(data_type, ArrayType)
            else data_type
        )

    nested_casts = {
        field.name: F.col(quote_identifier(field.name)).cast(
            rename_nested(field.dataType)
        )
        for field in df.schema
        if rename_nested(field.dataType) != field.dataType
    }
    return df.withColumns(nested_casts).toDF(*map(rename, df.columns))


def parse_timestamp_columns(df: DataFrame, *columns: str) -> DataFrame:
    """Replace string ``columns`` with parsed timestamps; unparseable values become null."""
    return df.withColumns({name: _cached_timestamp_expr(name) for name in columns})


@cache
def _cached_timestamp_expr(column: str) -> Column:
    """Build a column's `parse_instant` expression, cached to avoid hundreds of JVM calls."""
    return parse_instant(F.col(column))


def add_pushdown_barrier(df: DataFrame, column: str) -> DataFrame:
    """Prevent re-evaluation of an expensive ``column`` in downstream filters, joins and sorts.

    Spark inlines a column's expression into every predicate it pushes down. Pushdown stops at a
    generator, so the value is wrapped in one that yields exactly one row.
    """
    return df.withColumn(column, F.explode(F.array(column)))


def flatten_struct(df: DataFrame, key: str, column: str) -> DataFrame:
    """Build a child table of ``key`` and the struct's fields; a null struct yields null fields."""
    return df.select(key, f"{column}.*")


def explode_child(df: DataFrame, key: str, column: str) -> DataFrame:
    """Explode an array into a child table; a null or empty array yields one row of null fields."""
    return flatten_struct(
        df.select(key, F.explode_outer(column).alias(column)), key, column
    )
