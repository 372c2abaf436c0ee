"""Parameterized table reads: filtered by predicate tuples, or incremental from a watermark."""

import operator
from collections.abc import Sequence
from datetime import UTC, date, datetime, timedelta
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from claimlake.functions.conditions import ConfigError
from claimlake.functions.expressions import all_of
from claimlake.functions.text import as_number

COMPARISONS = {
    "=": operator.eq,
    "!=": operator.ne,
    "<": operator.lt,
    "<=": operator.le,
    ">": operator.gt,
    ">=": operator.ge,
}

Filter = tuple[str, str, Any]


def _build_predicate(df: DataFrame, name: str, op: str, value: Any) -> Column:
    if op not in COMPARISONS:
        raise ConfigError(
            f"Unknown operator {op!r}; use one of {', '.join(COMPARISONS)}."
        )
    compare = COMPARISONS[op]
    if isinstance(value, bool) or not isinstance(value, int | float):
        return compare(F.col(name), value)
    numeric_col = (
        F.col(name)
        if isinstance(df.schema[name].dataType, NumericType)
        else as_number(name)
    )
    # Handle nulls here rather than with coalesce to preserve Parquet predicate pushdown.
    return (
        compare(numeric_col, value) | numeric_col.isNull()
        if compare(0, value)
        else compare(numeric_col, value)
    )


def read_filtered(
    df: DataFrame,
    filters: Sequence[Filter] = (),
    columns: Sequence[str] = ("*",),
    order: Sequence[Column | str] = (),
    limit: int | None = None,
) -> DataFrame:
    """Return the rows that match all (column, operator, value) filters.

    Numeric comparisons treat null as 0. ``filters`` and ``order`` may reference unselected
    columns. A limit requires an order for deterministic results; a limit of 0 means no limit.
    """
    if limit and not order:
        raise ConfigError("A limit needs an order.")
    filtered_df = df.filter(
        all_of([_build_predicate(df, *condition) for condition in filters])
    )
    if order:
        filtered_df = filtered_df.orderBy(*order)
    return (filtered_df.limit(limit) if limit else filtered_df).select(*columns)


def get_high_watermark(df: DataFrame, time_col: str) -> datetime | None:
    """Return the maximum value of a timestamp column, for use as the next watermark."""
    micros = df.agg(F.unix_micros(F.max(time_col))).first()[0]
    if micros is None:
        return None
    return datetime.fromtimestamp(0, UTC) + timedelta(microseconds=micros)


def read_after_watermark(
    df: DataFrame,
    watermark: datetime | None,
    time_col: str,
    partition_col: str,
    end_date: date,
) -> DataFrame:
    """Return the rows strictly after ``watermark``, or no rows if it is None.

    Spark cannot infer a date partition range from a timestamp filter, so the range is given
    explicitly to enable partition pruning.
    """
    if watermark is None:
        return df.limit(0)
    in_date_range = F.col(partition_col).between(
        watermark.astimezone(UTC).date(), end_date
    )
    return df.filter(in_date_range & (F.col(time_col) > watermark))
