"""Test helpers that build small DataFrames and input files from Python values."""

import inspect
import itertools
import json
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import replace
from datetime import UTC, datetime, timedelta
from functools import cache
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from claimlake.site import Site
from claimlake.sources.inputs import Source

START = datetime(2024, 1, 10, tzinfo=UTC)

_serial = itertools.count(1)


def after_start(**duration: float) -> datetime:
    """Return the tests' base timestamp, ``START``, offset by the given duration."""
    return START + timedelta(**duration)


@cache
def _arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def make_df(spark: SparkSession, ddl: str, rows: Iterable[Sequence[Any]]) -> DataFrame:
    schema = _arrow_schema(ddl)
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table)


def evaluate(
    spark: SparkSession,
    column_fn: Callable[[Column], Column],
    values: Iterable[Any],
    kind: str = "string",
) -> list[Any]:
    """Apply a column function to each value and return the results in input order."""
    df = make_df(spark, f"value {kind}", [(value,) for value in values])
    # The coalesce prevents the optimizer from evaluating the expression at planning time.
    return (
        df.coalesce(1).select(column_fn(F.col("value"))).toArrow().column(0).to_pylist()
    )


def write_input_rows(
    site: Site, source: Source, rows: Iterable[Mapping[str, Any]]
) -> None:
    """Write rows to a new file in one of a site's inputs. Omitted columns are null."""
    write_input_table(
        site.data_dir,
        source,
        pa.Table.from_pylist(list(rows), _arrow_schema(source.schema)),
    )


def write_input_table(data_dir: str, source: Source, table: pa.Table) -> None:
    """Write a Parquet file atomically, since a stream may be reading the directory."""
    input_dir = Path(source.path(data_dir))
    filename = f"{next(_serial)}.parquet"
    input_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(table, input_dir / f".{filename}")
    (input_dir / f".{filename}").rename(input_dir / filename)


def message(
    body: Any, at: datetime = START, topic: str = "events", **headers: str
) -> dict[str, Any]:
    """Build a message log row with a monotonically increasing offset."""
    return {
        "topic": topic,
        "partition_id": 0,
        "msg_offset": next(_serial),
        "enqueued_at": at,
        "msg_key": "key",
        "body": json.dumps(body) if isinstance(body, dict) else body,
        "headers": [
            {"name": name, "content": content} for name, content in headers.items()
        ],
    }


def make_estimate_message(
    trace_id: str, at: datetime = START, kind: str = "documentsReceived", **payload: Any
) -> dict[str, Any]:
    body = {
        "type": f"claims.estimate.{kind}",
        "utcDateTime": f"{at:%Y-%m-%dT%H:%M:%S}Z",
        "traceId": trace_id,
        "data": {"assignmentId": "A1", **payload},
    }
    return message(body, at)


def make_transfer_attempt(
    media_id: str, at: datetime = START, **overrides: Any
) -> dict[str, Any]:
    """Build a successful transfer attempt for an estimate file, with optional field overrides."""
    return {
        "attempt_id": next(_serial),
        "finished_at": at,
        "source_domain": "estimate",
        "media_id": media_id,
        "trace_id": "t1",
        "owner_id": "A1",
        "status_subtype": "documentsReceived",
        "url": f"https://exports.estimate.example/{media_id}.pdf",
        "blob_path": f"inbox/{media_id}.pdf",
        "file_type": "PDF",
        "downloaded": True,
        **overrides,
    }


def make_api_response(at: datetime = START, **columns: Any) -> dict[str, Any]:
    """Build a successful response from the platform API."""
    return {"fetch_id": next(_serial), "fetched_at": at, "http_status": 200, **columns}


def received(messages_df: DataFrame) -> list[dict[str, Any]]:
    """Convert outgoing messages to the rows a downstream consumer would get from the broker."""
    return [message(None) | row for row in messages_df.toArrow().to_pylist()]


def with_clock(site: Site, now: datetime | None) -> Site:
    """Return a copy of the site with its run time set to ``now``."""
    return Site(site.spark, site.data_dir, replace(site.settings, run_time=now))


def run(site: Site, job: Callable[..., DataFrame], **options: Any) -> DataFrame:
    """Run a job on a site's inputs, writing any persisted output to the site's lake."""
    if "settings" in inspect.signature(job).parameters:
        options["settings"] = site.settings
    return job(site.spark, site.data_dir, **options)
