"""Comparing results as multisets of rows, with DuckDB's or with each other."""

import io
import json
import math
from contextlib import redirect_stdout
from datetime import UTC, datetime
from pathlib import Path
from typing import Any

import duckdb
from pyspark.sql import Column, DataFrame

from claimlake.plans.statements import get_macro_sql, build_statement

Rows = list[dict[str, Any]]

# Columns of JSON text in which key order, spacing and written nulls are free.
JSON_COLUMNS = ("record", "request", "properties", "answers_json")


def connect(data_dir: Path) -> duckdb.DuckDBPyConnection:
    """DuckDB with each input of a data folder as a view."""
    database = duckdb.connect()
    database.execute("SET TimeZone = 'UTC'")
    for path in data_dir.glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        database.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
    return database


def run_reference_sql(data_dir: Path, name: str) -> Rows:
    """The rows of the library's SQL statement of that name."""
    with connect(data_dir) as database:
        database.execute(get_macro_sql())
        return database.sql(build_statement(name)).to_arrow_table().to_pylist()


def collect_rows(frame: DataFrame) -> Rows:
    return frame.toArrow().to_pylist()


def to_sorted_tuples(rows: DataFrame, *columns: Column | str) -> list[tuple[Any, ...]]:
    """The given columns, or all, as tuples in ascending order with nulls first."""
    table = (rows.select(*columns) if columns else rows).toArrow()
    found = zip(*(values.to_pylist() for values in table.columns))
    return sorted(found, key=lambda row: [(value is not None, value) for value in row])


def decode_messages(messages: DataFrame) -> Rows:
    """Messages by topic and key, with their JSON bodies and their headers as dictionaries."""
    return [
        row
        | {
            "body": json.loads(row["body"]),
            "headers": dict(map(dict.values, row["headers"])),
        }
        for row in collect_rows(messages.orderBy("topic", "msg_key", "body"))
    ]


def get_query_plan(rows: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as text:
        rows.explain("formatted")
    return text.getvalue()


def _to_comparable(value: Any, numbers: list[float]) -> Any:
    """A value as nested tuples, with its floats moved to ``numbers`` for a tolerant comparison."""
    if isinstance(value, dict):
        return tuple(
            (name, _to_comparable(item, numbers)) for name, item in value.items()
        )
    if isinstance(value, list):
        return tuple(_to_comparable(item, numbers) for item in value)
    if isinstance(value, float):
        numbers.append(value if math.isfinite(value) else 0.0)
        return "number" if math.isfinite(value) else repr(value)
    return value.astimezone(UTC).isoformat() if isinstance(value, datetime) else value


def _normalise_row(row: dict[str, Any]) -> tuple[str, list[float]]:
    for name in JSON_COLUMNS:
        if isinstance(row.get(name), str):
            fields = {
                key: item
                for key, item in json.loads(row[name]).items()
                if item is not None
            }
            row = row | {name: json.dumps(fields, sort_keys=True)}
    numbers: list[float] = []
    return repr(_to_comparable(row, numbers)), numbers


def assert_same_rows(actual: Rows, expected: Rows) -> None:
    """The same rows in any order, with the same columns in the same order."""
    ours, theirs = (sorted(map(_normalise_row, rows)) for rows in (actual, expected))
    our_texts, their_texts = ({text for text, _ in rows} for rows in (ours, theirs))
    surplus = sorted(our_texts - their_texts)
    missing = sorted(their_texts - our_texts)
    assert not surplus and not missing, (
        f"{len(surplus)} surplus rows, such as {surplus[:1]}\n"
        f"{len(missing)} missing rows, such as {missing[:1]}"
    )
    assert len(ours) == len(theirs), f"{len(ours)} rows instead of {len(theirs)}"
    for (text, numbers), (wanted_text, wanted) in zip(ours, theirs):
        close = all(
            math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
            for a, b in zip(numbers, wanted)
        )
        assert text == wanted_text and close, f"{text}: {numbers} instead of {wanted}"
