"""Compile row conditions from configuration into column expressions.

A condition is ``{"any": [...]}``, ``{"all": [...]}`` or a single field predicate::

    {"field": "task_status", "not_in": ["ASSIGNED", "COMPLETED"]}

Predicates are null-safe: a null field equals only ``None``, so it satisfies ``not_equals`` and
``not_in`` for any other value.
"""

from collections.abc import Collection, Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from claimlake.functions.expressions import all_of, any_of

_LOGICAL_OPERATORS = {"any": any_of, "all": all_of}
_LIST_OPERATORS = ("in", "not_in")
_VALUE_OPERATORS = ("equals", "not_equals")


class ConfigError(ValueError):
    """Raised for invalid configuration, before any data is read."""


def get_field_paths(schema: StructType) -> set[str]:
    """Return all column names in a schema, including nested struct fields as dotted paths."""
    paths = set(schema.names)
    for field in schema:
        if isinstance(field.dataType, StructType):
            paths |= {
                f"{field.name}.{subpath}" for subpath in get_field_paths(field.dataType)
            }
    return paths


def compile_condition(condition: Mapping[str, Any], fields: Collection[str]) -> Column:
    """Validate a condition against the known fields and compile it to a boolean column."""
    if not isinstance(condition, Mapping):
        raise ConfigError(f"A condition must be a mapping, not {condition!r}.")
    for operator, combine in _LOGICAL_OPERATORS.items():
        if operator in condition:
            operands = _require_list(condition[operator], operator)
            return combine([compile_condition(operand, fields) for operand in operands])
    return _compile_field_predicate(condition, fields)


def _compile_field_predicate(
    predicate: Mapping[str, Any], fields: Collection[str]
) -> Column:
    if predicate.get("field") not in fields:
        raise ConfigError(f"Unknown field {predicate.get('field')!r} in {predicate!r}.")
    operators = [key for key in predicate if key != "field"]
    if len(operators) != 1 or operators[0] not in _VALUE_OPERATORS + _LIST_OPERATORS:
        supported = ", ".join(_VALUE_OPERATORS + _LIST_OPERATORS)
        raise ConfigError(
            f"Expected exactly one operator of {supported} in {predicate!r}."
        )
    op = operators[0]
    values = (
        _require_list(predicate[op], op) if op in _LIST_OPERATORS else [predicate[op]]
    )
    matches = any_of(F.col(predicate["field"]).eqNullSafe(value) for value in values)
    return ~matches if op.startswith("not_") else matches


def _require_list(value: Any, key: str) -> list[Any]:
    if not isinstance(value, list | tuple):
        raise ConfigError(f"{key!r} takes a list, not {value!r}.")
    return list(value)
