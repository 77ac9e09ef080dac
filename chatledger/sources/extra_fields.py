"""Schema evolution for feeds: configured fields that extend the declared schema."""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType, VariantType

from chatledger.operators.columns import snake_case

# Maps each configurable type to its Spark type and a regex of the accepted JSON value types, as
# reported by schema_of_variant. Values of any other type become null.
_FIELD_TYPES = {
    "text": ("string", r"^(STRING|BIGINT|DECIMAL)"),
    "integer": ("bigint", "^BIGINT"),
    "boolean": ("boolean", "^BOOLEAN"),
}


@dataclass(frozen=True)
class ExtraFields:
    """Additional JSON fields of a record, each mapped to a type name or to nested fields.

    A mapping named after a declared struct or array, such as ``profile``, extends that field. Any
    other mapping defines a new object, which is flattened into one column per field, such as
    ``device_kind``.
    """

    types: Mapping[str, Any] = field(default_factory=dict)

    def __post_init__(self) -> None:
        for path, type_name in _iter_leaf_fields(self.types):
            if type_name not in _FIELD_TYPES:
                raise ValueError(
                    f"{'.'.join(path)} must be one of {list(_FIELD_TYPES)}, not {type_name!r}"
                )

    def widen(self, base_schema: StructType) -> StructType:
        """Return the parsing schema: ``base_schema`` plus the extra fields as variants."""
        fields = []
        for base_field in base_schema:
            dtype = base_field.dataType
            if nested := self._inside(base_field):
                is_array = isinstance(dtype, ArrayType)
                dtype = (
                    ArrayType(nested.widen(dtype.elementType))
                    if is_array
                    else nested.widen(dtype)
                )
            fields.append(StructField(base_field.name, dtype))
        fields += [StructField(name, VariantType()) for name in self._new(base_schema)]
        return StructType(fields)

    def columns(self, base_schema: StructType) -> list[str]:
        """Return the names of the added top-level columns."""
        return [
            snake_case("_".join(path))
            for path, _ in _iter_leaf_fields(self._new(base_schema))
        ]

    def typed_fields(self, record: Column, base_schema: StructType) -> Iterator[Column]:
        """Yield the fields of a record parsed with `widen`, casting extra fields to their types."""
        for base_field in base_schema:
            nested = self._inside(base_field)
            value = record[base_field.name]
            yield (
                nested._nested(value, base_field.dataType) if nested else value
            ).alias(base_field.name)
        for (name, *path), type_name in _iter_leaf_fields(self._new(base_schema)):
            spark_type, type_pattern = _FIELD_TYPES[type_name]
            json_path = "".join(f'["{segment}"]' for segment in path)
            value = F.try_variant_get(record[name], f"${json_path}", "variant")
            typed = F.when(
                F.schema_of_variant(value).rlike(type_pattern),
                value.try_cast(spark_type),
            )
            yield typed.alias("_".join([name, *path]))

    def _nested(self, value: Column, dtype: StructType | ArrayType) -> Column:
        if isinstance(dtype, ArrayType):
            return F.transform(
                value, lambda element: self._nested(element, dtype.elementType)
            )
        return F.when(value.isNotNull(), F.struct(*self.typed_fields(value, dtype)))

    def _new(self, base_schema: StructType) -> dict[str, Any]:
        return {
            name: spec
            for name, spec in self.types.items()
            if name not in base_schema.names
        }

    def _inside(self, base_field: StructField) -> "ExtraFields | None":
        if base_field.name not in self.types:
            return None
        is_nested = isinstance(base_field.dataType, StructType | ArrayType)
        if not (is_nested and isinstance(self.types[base_field.name], Mapping)):
            raise ValueError(f"{base_field.name} is already a declared field")
        return ExtraFields(self.types[base_field.name])


def _iter_leaf_fields(
    types: Mapping[str, Any], *parent_path: str
) -> Iterator[tuple[list[str], str]]:
    for name, spec in types.items():
        if isinstance(spec, Mapping):
            yield from _iter_leaf_fields(spec, *parent_path, name)
        else:
            yield [*parent_path, name], spec
