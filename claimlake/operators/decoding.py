"""Decode JSON into a declared schema, regardless of its field naming convention."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType

from claimlake.functions.expressions import last_item, let, build_struct
from claimlake.functions.json_text import (
    parse_json_map,
    parse_json_strict,
    preserve_number_literals,
    blank_string_values,
)
from claimlake.functions.text import snake_case
from claimlake.operators.conform import cast_value


def _fields(value: Column) -> Column:
    def build_field(text_entry: Column, outline_entry: Column) -> Column:
        return build_struct(
            name=snake_case(text_entry.key),
            text=text_entry.value,
            outline=outline_entry.value,
        )

    entries = (
        F.map_entries(parse_json_map(value[part])) for part in ("text", "outline")
    )
    return F.zip_with(*entries, build_field)


def _parse_array_elements(value: Column) -> Column:
    arrays = (
        parse_json_strict(value[part], "array<string>") for part in ("text", "outline")
    )
    return F.zip_with(
        *arrays, lambda text, outline: build_struct(text=text, outline=outline)
    )


def _decode_value(value: Column, data_type: DataType) -> Column:
    """Decode a value's ``text``, using ``outline`` (strings blanked) to detect its structure."""

    def decode_field(fields: Column, schema_field: StructField) -> Column:
        last_match = last_item(fields, lambda field: field["name"] == schema_field.name)
        return let(
            last_match, lambda field: _decode_value(field, schema_field.dataType)
        ).alias(schema_field.name)

    def decode_struct(fields: Column) -> Column:
        return F.when(
            fields.isNotNull(),
            F.struct(*(decode_field(fields, field) for field in data_type)),
        )

    match data_type:
        case StructType():
            return let(_fields(value), decode_struct)
        case ArrayType():
            return F.transform(
                _parse_array_elements(value),
                lambda item: _decode_value(item, data_type.elementType),
            )
    is_scalar = ~value["outline"].substr(1, 1).isin("{", "[")
    return F.when(is_scalar, cast_value(value["text"], StringType(), data_type))


def decode_json(json_col: Column | str, data_type: DataType) -> Column:
    """Parse JSON as ``data_type``, recursively normalizing field names to snake_case.

    If names collide after normalization, the last field is used. Undeclared fields are dropped.
    Values that are missing or have the wrong structure become null without affecting the others.
    """

    def with_outline(lossless_json: Column) -> Column:
        return build_struct(
            text=lossless_json, outline=blank_string_values(lossless_json)
        )

    return let(
        let(preserve_number_literals(json_col), with_outline),
        lambda value: _decode_value(value, data_type),
    )
