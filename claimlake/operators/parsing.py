"""Extract declared fields from a JSON string column."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlake.functions.expressions import any_of
from claimlake.functions.json_text import (
    may_contain_lossy_number,
    parse_wrapped_json,
    quote_floats,
    sole_value,
)
from claimlake.operators.frames import with_columns_evaluated_once

LIST = "[]"
MAP = "{}"

_LEAF_TYPES = {LIST: "array<string>", MAP: "map<string,string>"}


def with_json_fields(
    df: DataFrame, json_col: str, fields: Mapping[str, str], embedded: str | None = None
) -> DataFrame:
    """Add fields of a JSON object as string columns, along with an ``is_object`` flag.

    The parser skips unrequested fields. Most rows are parsed once; only those in which the
    parser may have reformatted a number are parsed again with their numbers quoted.

    Args:
        df: A batch or streaming DataFrame.
        json_col: Name of the JSON string column.
        fields: Mapping of output name to dotted path. A path ending in ``[]`` reads an array
            of strings; one ending in ``{}`` reads an object as a map of strings.
        embedded: A top-level field containing an object, either nested or as a JSON string.
    """
    prefix = f"{embedded}."
    column_paths = {
        name: (
            f"_payload.{path.removeprefix(prefix)}"
            if path.startswith(prefix)
            else f"_document.{path}"
        )
        for name, path in fields.items()
    }
    json_sources = {"_document": json_col}
    if any(path.startswith("_payload.") for path in column_paths.values()):
        json_sources["_payload"] = f"_document.{embedded}"
    schemas = _infer_field_types([*column_paths.values(), *json_sources.values()])
    values = {
        name: F.col(path.rstrip(LIST + MAP)) for name, path in column_paths.items()
    }

    parsed_df = df
    for target_col, source_col in json_sources.items():
        parsed_df = parsed_df.withColumn(
            target_col, parse_wrapped_json(source_col, schemas[target_col])
        )
        parsed_df = parsed_df.withColumn(target_col, sole_value(F.col(target_col)))

    may_be_reformatted = _has_reformatted_number(
        values, fields
    ) & may_contain_lossy_number(json_col)
    parsed_df = parsed_df.withColumn("_respelled", may_be_reformatted)
    for target_col, source_col in json_sources.items():
        reparsed = F.from_json(quote_floats(source_col), schemas[target_col])
        needs_reparse = F.col("_respelled") & F.col(target_col).isNotNull()
        parsed_df = parsed_df.withColumn(
            target_col, F.when(needs_reparse, reparsed).otherwise(F.col(target_col))
        )

    is_object = F.col("_document").isNotNull()
    return with_columns_evaluated_once(parsed_df, **values, is_object=is_object).drop(
        *json_sources, "_respelled"
    )


def _infer_field_types(paths: Iterable[str]) -> dict[str, str]:
    """Map each top-level field in the dotted paths to the minimal type covering its subpaths."""
    leaf_types, nested_paths = {}, {}
    for path in paths:
        head, _, subpath = path.partition(".")
        if subpath:
            nested_paths.setdefault(head, []).append(subpath)
        else:
            leaf_types[head.rstrip(LIST + MAP)] = _LEAF_TYPES.get(head[-2:], "string")
    return leaf_types | {
        name: _struct_type(subpaths) for name, subpaths in nested_paths.items()
    }


def _struct_type(paths: Iterable[str]) -> str:
    fields_ddl = ",".join(
        f"`{name}`:{data_type}" for name, data_type in _infer_field_types(paths).items()
    )
    return f"struct<{fields_ddl}>"


def _has_reformatted_number(
    values: Mapping[str, Column], fields: Mapping[str, str]
) -> Column:
    """Check whether any extracted string looks like a number reformatted by the parser."""
    scalars, arrays = [], []
    for name, value in values.items():
        if fields[name].endswith(MAP):
            arrays.append(F.map_values(value))
        else:
            (arrays if fields[name].endswith(LIST) else scalars).append(value)

    def looks_reformatted(text: Column) -> Column:
        # Digits and the minus sign sort before the colon, so most strings skip the regex.
        is_decimal = (text < ":") & text.contains(".") & text.rlike(r"\A-?\d++\.\d")
        return is_decimal | (text == "0") | text.contains("Infinity")

    all_arrays = [F.array(*scalars), *arrays] if scalars else arrays
    return any_of(F.exists(array, looks_reformatted) for array in all_arrays)
