"""Small combinators for building column expressions from rules and constants."""

import operator
from collections.abc import Callable, Iterable, Mapping
from functools import reduce
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

Rule = tuple[Column, Any]


def column(value: Column | str) -> Column:
    """Accept a column or its name, as Spark's built-in functions do, and return a Column."""
    return F.col(value) if isinstance(value, str) else value


def alias_columns(columns: Mapping[str, Column | str]) -> list[Column]:
    """Convert a mapping of output names to expressions into a select list."""
    return [column(value).alias(name) for name, value in columns.items()]


def build_struct(*cols: str, **aliased_cols: Column | str) -> Column:
    """Build a struct from column names and expressions aliased by keyword."""
    return F.struct(*cols, *alias_columns(aliased_cols))


def literal_struct(**values: Any) -> Column:
    """Build a struct from Python values."""
    return build_struct(**{name: F.lit(value) for name, value in values.items()})


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate an expensive ``value`` once, regardless of how often ``body`` references it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def first_match(*rules: Rule, default: Any = None) -> Column:
    """Return the value of the first matching (condition, value) rule, else ``default``."""
    if not rules:
        return F.lit(default)
    case_expr = F.when(*rules[0])
    for rule in rules[1:]:
        case_expr = case_expr.when(*rule)
    return case_expr if default is None else case_expr.otherwise(default)


def all_matches(rules: Iterable[Rule]) -> Column:
    """Return an array of the values of all matching (condition, value) rules, in order."""
    return F.array_compact(F.array(*(F.when(*rule) for rule in rules)))


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, list(conditions) or [F.lit(False)])


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, list(conditions) or [F.lit(True)])


def is_true(condition: Column | str) -> Column:
    """Evaluate a condition, treating null as false."""
    return F.coalesce(condition, F.lit(False))


def coalesce_zero(value: Column | str) -> Column:
    return F.coalesce(value, F.lit(0))


def translate(
    key: Column | str, mapping: Mapping[Any, Any], default: Any = None
) -> Column:
    """Look up ``key`` in a small mapping of constants."""
    key = column(key)
    return first_match(*((key == k, v) for k, v in mapping.items()), default=default)


def first_item(items: Column | str, predicate: Callable[[Column], Column]) -> Column:
    """Return the first array element matching the predicate, or null."""
    return F.get(F.filter(items, predicate), 0)


def last_item(items: Column | str, predicate: Callable[[Column], Column]) -> Column:
    """Return the last array element matching the predicate, or null."""
    return F.try_element_at(F.filter(items, predicate), F.lit(-1))


def group_items_by_key(items: Column) -> Column:
    """Group a small array of (key, value) structs into (key, values) structs, preserving order."""

    def build_group(key: Column) -> Column:
        return build_struct(
            key=key, values=F.filter(items, lambda item: item["key"] == key)["value"]
        )

    return F.transform(F.array_distinct(items["key"]), build_group)


def floor_div(value: Column, divisor: int) -> Column:
    """Perform exact integer division, rounding toward negative infinity."""
    return F.call_function("div", value - F.pmod(value, F.lit(divisor)), F.lit(divisor))
