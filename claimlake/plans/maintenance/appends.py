"""Append rows whose schema differs from the target table's."""

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from claimlake.functions.conditions import ConfigError
from claimlake.functions.text import trim_whitespace
from claimlake.functions.times import iso_time
from claimlake.operators.conform import (
    align_column_types,
    conform_to_schema,
    map_columns,
    find_type_differences,
    merge_schemas,
)
from claimlake.operators.frames import create_literal_df
from claimlake.plans.platform.api import filter_successful_responses
from claimlake.settings import DEFAULTS, Settings
from claimlake.site import Site
from claimlake.sources.inputs import PROJECT_DOCUMENTS, TASK_EVENTS
from claimlake.sources.instalments import get_load_increments
from claimlake.sources.tables import TableSpec
from claimlake.streaming.microbatch import MicroBatch, create_per_run_batch
from claimlake.streaming.workers import Worker, drain

PROPERTIES = TableSpec("projects/properties")
TYPE_DIFFERENCES = TableSpec("projects/property_type_differences")
TASK_HISTORY = TableSpec("tasks/history", partition_by=("year", "month", "day"))

PROPERTY_TYPES = "year_built bigint, square_footage double, date_of_loss timestamp"
# Maps each task history column to its source event field.
TASK_HISTORY_MAPPING = {
    "message_id": "message_id",
    "event_timestamp": "event_timestamp",
    "assignment": "assignment_id",
    "project": "project_id",
    "status": "task_status",
    "channel": "delivery_channel",
}


def schema_evolving_append(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Append an all-string batch with different columns to a typed table; return the evolved table.

    The batch is cast to the table's types, so upstream schema drift does not fail the load.
    Columns that needed a cast are recorded for follow-up.
    """
    site = Site(spark, data_dir, settings)
    table = site.table(PROPERTIES)
    writer_name = "property-load"
    documents_df = filter_successful_responses(site.read(PROJECT_DOCUMENTS)).select(
        "*", "project.*"
    )
    history_df, incremental_df = (
        documents_df.filter(increment.covers("fetched_at"))
        for increment in get_load_increments(settings)
    )
    property_schema = StructType.fromDDL(PROPERTY_TYPES)

    initial_df = history_df.select(
        "fetch_id",
        "project_id",
        "status",
        *property_schema.names,
        F.lit(None).alias("coverages"),
    )
    table.append(
        align_column_types(initial_df, property_schema), site.backfill(writer_name, 0)
    )

    incoming_df = incremental_df.select(
        "fetch_id", "project_id", *property_schema.names, "company_name"
    )
    differences = find_type_differences(incoming_df.schema, table.read().schema)
    with MicroBatch(site, site.backfill(writer_name, 1)) as batch:
        batch.emit(PROPERTIES, incoming_df)
        batch.emit(
            TYPE_DIFFERENCES,
            create_literal_df(
                spark,
                differences,
                "column_name string, incoming_type string, stored_type string",
            ),
        )
    # An empty batch does not evolve the table schema, but the result must still have all columns.
    stored_df = table.read()
    return conform_to_schema(
        stored_df, merge_schemas(stored_df.schema, incoming_df.schema)
    )


def with_date_parts(df: DataFrame, timestamp_col: str) -> DataFrame:
    """Add year, month and day columns from an ISO timestamp string, in the sender's time zone."""
    local_date = F.when(
        iso_time(timestamp_col).isNotNull(),
        trim_whitespace(timestamp_col).substr(1, 10).cast("date"),
    )
    return df.withColumns(
        {
            "year": F.year(local_date),
            "month": F.month(local_date),
            "day": F.day(local_date),
        }
    )


def build_history_writer(
    mapping: Mapping[str, str] = TASK_HISTORY_MAPPING, table: TableSpec = TASK_HISTORY
) -> Worker:
    """Build a worker that stores all task events using a column mapping, one write per trigger."""

    def process_batch(events_df: DataFrame, batch: MicroBatch) -> None:
        column_mapping = {**mapping, **{name: name for name in table.partition_by}}
        batch.emit(
            table,
            map_columns(with_date_parts(events_df, "event_timestamp"), column_mapping),
        )

    name = (
        "task-history"
        if table.name == TASK_HISTORY.name
        else table.name.replace("/", "-")
    )
    return Worker(f"{name}-writer", TASK_EVENTS, process_batch)


def mapped_partitioned_sink(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    mapping: Mapping[str, str] = TASK_HISTORY_MAPPING,
    table: str = TASK_HISTORY.name,
    mode: str = "append",
) -> DataFrame:
    """Stream task events into a date-partitioned table using a column mapping; return the table.

    Unmapped fields are dropped, and mapped fields missing from the events become null. Events with
    an unparseable timestamp are stored with a null date. ``append`` mode adds only new events;
    ``overwrite`` replaces the table with all events at once, which is required after a mapping
    change. Do not mix modes on the same table.
    """
    if mode not in ("append", "overwrite"):
        raise ConfigError(f"mode must be append or overwrite, not {mode!r}.")
    site = Site(spark, data_dir, settings)
    spec = replace(TASK_HISTORY, name=table, snapshot=mode == "overwrite")
    writer = build_history_writer(mapping, spec)
    if spec.snapshot:
        with create_per_run_batch(site, f"overwriting-{writer.name}") as batch:
            writer.handle(site.read(TASK_EVENTS), batch)
    else:
        drain(site, writer)
    return site.table(spec).read()
