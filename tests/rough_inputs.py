"""Generate a small test dataset with far more corruption than real input.

All corruption is synthetic. Each record gets a copy in which nullable values are randomly
replaced with null, padded, empty or out-of-range values, including in nested fields and JSON
strings. About a third of the copies share a hot key, copies have the same ordering timestamps
as their originals, and duplicate rows are added to sources that allow redelivery.
"""

import json
import math
import random
from datetime import timedelta
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq

from claimlake.sources.inputs import SOURCES, Source

Row = dict[str, Any]

CORRUPTION_RATE = 0.08
JSON_COLUMNS = ("body", "line_text")
# Sources that may contain duplicate rows.
SOURCES_WITH_REDELIVERY = (
    "task_events",
    "transfer_attempts",
    "metric_samples",
    "log_lines",
)
# Non-nullable columns, in addition to each source's key and ordering columns.
NON_NULL_COLUMNS = {
    "estimate_messages": ("topic",),
    "platform_messages": ("topic",),
    "project_documents": ("project_id", "http_status"),
    "task_documents": ("assignment_id", "http_status"),
    "project_listings": ("project_id", "http_status", "listing_kind"),
    "transfer_attempts": ("downloaded",),
    "metric_samples": ("reading",),
    "metric_scrapes": ("instance_id",),
    "partition_snapshots": ("begin_seq", "end_seq", "is_empty"),
}
HOT_VALUES = {
    **dict.fromkeys(("traceId", "trace_id", "msg_key"), "hot-trace"),
    **dict.fromkeys(("project_id", "projectId"), "7"),
    **dict.fromkeys(("assignment_id", "task_assignment_id", "taskAssignmentId"), "8"),
    **dict.fromkeys(("media_id", "mediaId", "mediaID"), "9"),
}


def _get_replacement_values(value: Any, in_json: bool) -> list[Any]:
    """Return candidate replacements for a value. Inside JSON, they may have a different type."""
    if isinstance(value, str):
        variants = ["", " ", f" {value}\t", value.upper(), f"{value}é𝄞"]
        return [None, *variants, 0, 5, True] if in_json else [None, *variants]
    if in_json:
        return [None, 7, "text"]
    if isinstance(value, float):
        return [None, math.nan, math.inf, -0.5, 1e12]
    if isinstance(value, list):
        return [None, []]
    return [None, 0, -1, 2**31 - 1] if type(value) is int else [None]


def _corrupt_value(
    value: Any, chance: random.Random, hot: bool, in_json: bool = False
) -> Any:
    if chance.random() < CORRUPTION_RATE:
        return chance.choice(_get_replacement_values(value, in_json))
    if isinstance(value, list):
        items = value + value[: chance.randrange(2)]
        return [_corrupt_value(item, chance, hot, in_json) for item in items]
    if isinstance(value, dict):
        return {
            name: _corrupt_value(
                HOT_VALUES.get(name, item) if hot else item, chance, hot, in_json
            )
            for name, item in value.items()
        }
    return value


def _corrupt_json(text: str | None, chance: random.Random, hot: bool) -> str | None:
    try:
        document = json.loads(text or "")
    except ValueError:
        return text
    text = json.dumps(
        _corrupt_value(document, chance, hot, in_json=True),
        ensure_ascii=chance.random() < 0.5,
    )
    return chance.choice(
        [text[:-1], f"{text} x", f"[{text}]", f" {text}\n", *[text] * 30]
    )


def _corrupt_row(source: Source, row: Row, chance: random.Random) -> Row:
    hot = chance.random() < 1 / 3
    required_columns = (
        *source.identity,
        *source.order,
        *NON_NULL_COLUMNS.get(source.name, ()),
    )
    corrupted = {}
    for name, value in row.items():
        value = HOT_VALUES.get(name, value) if hot else value
        corrupt_fn = _corrupt_json if name in JSON_COLUMNS else _corrupt_value
        corrupted[name] = (
            value if name in required_columns else corrupt_fn(value, chance, hot)
        )
    key_column = source.identity[-1]
    corrupted[key_column] += (
        10**12
        if isinstance(corrupted[key_column], int)
        else timedelta(microseconds=20_000_001)
    )
    return corrupted


def write_corrupted_inputs(clean_dir: Path, output_dir: Path, seed: int = 1) -> None:
    rng = random.Random(seed)
    for source in SOURCES:
        table = pq.read_table(source.path(str(clean_dir)))
        rows = table.to_pylist()
        rows_by_key = {
            tuple(row[name] for name in source.identity): row for row in rows
        }
        rows += [_corrupt_row(source, row, rng) for row in rows_by_key.values()]
        if source.name in SOURCES_WITH_REDELIVERY:
            rows += rng.choices(rows, k=len(rows) // 10)
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), source.path(str(output_dir))
        )


def write_empty_inputs(clean_dir: Path, output_dir: Path) -> None:
    for source in SOURCES:
        schema = pq.read_schema(source.path(str(clean_dir)))
        pq.write_table(schema.empty_table(), source.path(str(output_dir)))
