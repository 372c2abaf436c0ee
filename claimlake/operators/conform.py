"""Conform loosely typed DataFrames to a table schema."""

import re
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    FractionalType,
    IntegralType,
    MapType,
    NullType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from claimlake.functions.conditions import get_field_paths
from claimlake.functions.expressions import alias_columns
from claimlake.functions.text import (
    CAMEL_WORD_START,
    as_flag,
    as_integer,
    extract_decimal_text,
    trim_whitespace,
)
from claimlake.functions.times import DAY, iso_time, utc_date


class TypeDifference(NamedTuple):
    """A column whose type differs between an incoming batch and the stored table."""

    column_name: str
    incoming_type: str
    stored_type: str


def cast_value(value: Column, source_type: DataType, target_type: DataType) -> Column:
    """Cast a value, returning null if it is invalid. Timestamps without a time zone are UTC."""
    match source_type, target_type:
        case StringType(), IntegralType():
            value = as_integer(value)
        case StringType(), FractionalType():
            value = extract_decimal_text(value)
        case StringType(), BooleanType():
            value = as_flag(value)
        case StringType(), TimestampType():
            value = iso_time(value)
        case StringType(), DateType():
            midnight = F.concat(trim_whitespace(value), F.lit("T00:00:00"))
            value = utc_date(F.coalesce(iso_time(value), iso_time(midnight)))
        case TimestampType(), DateType():
            value = utc_date(value)
        case DateType(), TimestampType():
            value = F.timestamp_seconds(F.unix_date(value).cast("bigint") * DAY)
        case TimestampNTZType(), TimestampType():
            value = F.concat(value.cast("string"), F.lit("Z"))
    return value.try_cast(target_type)


def find_type_differences(
    incoming: StructType, stored: StructType
) -> list[TypeDifference]:
    """Return the columns that appear in both schemas with different types."""
    common_columns = [
        TypeDifference(
            name,
            incoming[name].dataType.simpleString(),
            stored[name].dataType.simpleString(),
        )
        for name in stored.names
        if name in incoming.names
    ]
    return [
        column
        for column in common_columns
        if column.incoming_type != column.stored_type
    ]


def align_column_types(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast columns to their types in ``schema``, keeping any extra columns.

    Extra ``NullType`` columns are cast to string because that type cannot be written to files.
    """
    source_types = {field.name: field.dataType for field in df.schema}
    null_type_columns = [
        name
        for name, data_type in source_types.items()
        if isinstance(data_type, NullType)
    ]
    casts = {name: F.col(name).cast("string") for name in null_type_columns}
    for name, _, _ in find_type_differences(df.schema, schema):
        casts[name] = cast_value(F.col(name), source_types[name], schema[name].dataType)
    return df.withColumns(casts) if casts else df


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast columns to ``schema``, add missing columns as null and drop extra columns."""
    existing_columns = set(df.columns)
    missing_columns = {
        f.name: F.lit(None).cast(f.dataType)
        for f in schema
        if f.name not in existing_columns
    }
    return (
        align_column_types(df, schema)
        .withColumns(missing_columns)
        .select(*schema.names)
    )


def dropped_columns(df: DataFrame, schema: StructType) -> list[str]:
    """Return the columns that ``conform_to_schema`` drops."""
    return [name for name in df.columns if name not in schema.names]


def merge_schemas(stored: StructType, incoming: StructType) -> StructType:
    """Return the stored schema with any new incoming columns appended."""
    return StructType(
        [*stored, *(field for field in incoming if field.name not in stored.names)]
    )


def map_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Select output columns by source field or dotted path; missing fields become null strings."""
    field_paths = get_field_paths(df.schema)
    null_string = F.lit(None).cast("string")
    columns = {
        name: path if path in field_paths else null_string
        for name, path in mapping.items()
    }
    return df.select(*alias_columns(columns))


def _to_snake_case_type(data_type: DataType) -> DataType:
    match data_type:
        case StructType():
            names = (
                re.sub(CAMEL_WORD_START, "_", name).lower() for name in data_type.names
            )
            types = (_to_snake_case_type(field.dataType) for field in data_type)
            return StructType(list(map(StructField, names, types)))
        case ArrayType():
            return ArrayType(_to_snake_case_type(data_type.elementType))
        case MapType():
            return MapType(data_type.keyType, _to_snake_case_type(data_type.valueType))
    return data_type


def rename_to_snake_case(df: DataFrame) -> DataFrame:
    """Recursively rename camelCase columns and nested struct fields to snake_case."""
    renames = zip(df.columns, _to_snake_case_type(df.schema))
    return df.select(
        *(F.col(old).cast(new.dataType).alias(new.name) for old, new in renames)
    )
