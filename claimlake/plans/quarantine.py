"""Quarantine a worker's invalid input records along with their rejection reason."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlake.functions.expressions import Rule
from claimlake.functions.text import is_blank
from claimlake.site import Site
from claimlake.sources.inputs import POSITION
from claimlake.sources.tables import TableSpec
from claimlake.streaming.microbatch import MicroBatch
from claimlake.streaming.workers import Worker

MESSAGE_COLUMNS = ("topic", *POSITION, "enqueued_at", "msg_key", "headers", "body")


def unreadable_body_rules() -> tuple[Rule, Rule]:
    """Return the rejection rules for messages whose body is not a JSON object."""
    is_malformed = ~F.col("is_object")
    return (is_malformed & is_blank("body"), "empty_body"), (
        is_malformed,
        "not_an_object",
    )


def blank_field_rules(names: Iterable[str]) -> list[Rule]:
    return [(is_blank(name), f"blank_{name}") for name in names]


def missing_field_rules(names: Iterable[str]) -> list[Rule]:
    return [(F.col(name).isNull(), f"missing_{name}") for name in names]


def _quarantine_table(worker_name: str) -> TableSpec:
    return TableSpec(f"quarantine/{worker_name}")


def quarantine(batch: MicroBatch, rejected: DataFrame) -> None:
    """Write rejected rows, which include a ``reason`` column, to the worker's quarantine table."""
    batch.emit(_quarantine_table(batch.id.writer), rejected)


def with_rejected_message(validated: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``columns``, ``reason`` and a ``message`` struct populated only for rejected rows.

    This avoids caching the raw body and headers of accepted rows.
    """
    message = F.when(F.col("reason").isNotNull(), F.struct(*MESSAGE_COLUMNS))
    return validated.select(*columns, "reason", message.alias("message"))


def filter_accepted(validated: DataFrame) -> DataFrame:
    """Return the accepted rows from the output of ``with_rejected_message``."""
    return validated.filter(F.col("reason").isNull()).drop("reason", "message")


def get_rejected_messages(validated: DataFrame) -> DataFrame:
    """Return the original message and reason for each rejected row so that it can be corrected."""
    return validated.filter(F.col("reason").isNotNull()).select("message.*", "reason")


def quarantine_messages(batch: MicroBatch, validated: DataFrame) -> None:
    """Write the output of ``get_rejected_messages`` to the worker's quarantine table."""
    quarantine(batch, get_rejected_messages(validated))


def read_quarantine(site: Site, worker: Worker) -> DataFrame:
    """Read a worker's quarantine table."""
    return site.table(_quarantine_table(worker.name)).read()
