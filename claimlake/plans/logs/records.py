"""Load and search log records, i.e. log file lines that parse as JSON objects."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlake.functions.json_text import (
    parse_json_members,
    build_json_object,
    may_contain_keywords,
)
from claimlake.functions.times import iso_time
from claimlake.operators.joins import lookup
from claimlake.operators.keyed import top_n_per_key
from claimlake.operators.parsing import with_json_fields
from claimlake.settings import DEFAULTS, Settings
from claimlake.site import Site
from claimlake.sources.inputs import LOG_LINES
from claimlake.sources.tables import TableSpec
from claimlake.streaming.memory import deduplicate_across_batches
from claimlake.streaming.microbatch import MicroBatch
from claimlake.streaming.workers import Worker, drain

LOG_TABLE = TableSpec("logs/records")
LINE_COUNTS = TableSpec("logs/line_counts")

# Candidate timestamp fields, in order of preference.
TIME_FIELDS = ("ts", "timestamp")
# Maps each string column of the log table to its JSON path in a record.
LOG_MAPPING = {
    **{
        name: name
        for name in "level message logger module trace_id worker_id cycle_id domain stage".split()
    },
    "exception": "exception.stacktrace",
}
_DISPLAY_FIELDS = (
    "ts",
    "logger",
    "message",
    "domain",
    "stage",
    "worker_id",
    "trace_id",
)


def parse_log_records(lines: DataFrame, fields: Mapping[str, str]) -> DataFrame:
    """Extract each record's file, line number and given fields, keeping redelivered duplicates."""
    return (
        with_json_fields(lines, "line_text", fields)
        .filter("is_object")
        .select(*LOG_LINES.identity, *fields)
    )


def table_rows(lines: DataFrame, mapping: Mapping[str, str] = LOG_MAPPING) -> DataFrame:
    """Parse each line into the log table's columns plus a ``readable`` flag.

    Unmapped top-level fields are collected in the ``properties`` JSON object.
    """
    time_mapping = {f"_{name}": name for name in TIME_FIELDS}
    mapped_fields = [
        *TIME_FIELDS,
        *(path for path in mapping.values() if "." not in path),
    ]
    properties = F.map_filter(
        parse_json_members("line_text"), lambda key, _: ~key.isin(mapped_fields)
    )
    return with_json_fields(lines, "line_text", {**time_mapping, **mapping}).select(
        *LOG_LINES.identity,
        iso_time(F.coalesce(*time_mapping)).alias("logged_at"),
        *mapping,
        F.when(F.col("is_object"), build_json_object(properties)).alias("properties"),
        F.col("is_object").alias("readable"),
    )


def _write_records(rows: DataFrame, batch: MicroBatch) -> None:
    deduped_df = deduplicate_across_batches(batch, rows, LOG_LINES.identity)
    batch.emit(LOG_TABLE, deduped_df.filter("readable").drop("readable"))
    batch.tally(LINE_COUNTS, deduped_df, ["readable"])


def build_log_writer(mapping: Mapping[str, str] = LOG_MAPPING) -> Worker:
    """Build a worker that writes the log table using a mapping of columns to dotted JSON paths."""
    return Worker(
        "log-writer", LOG_LINES, _write_records, partial(table_rows, mapping=mapping)
    )


def log_table_load(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    mapping: Mapping[str, str] = LOG_MAPPING,
) -> DataFrame:
    """Stream log lines into the typed log table and return it. Malformed lines are only counted."""
    site = Site(spark, data_dir, settings)
    drain(site, build_log_writer(mapping))
    return site.table(LOG_TABLE).read()


def get_tail_start_lines(lines: DataFrame, num_lines: int) -> DataFrame:
    """Find where each file's last ``num_lines`` lines start, without reading the line text."""
    line_numbers_df = lines.select(*LOG_LINES.identity).distinct()
    tail_df = top_n_per_key(
        line_numbers_df, ["file_path"], [F.desc("line_no")], num_lines, rank="place"
    )
    return tail_df.groupBy("file_path").agg(F.min("line_no").alias("tail_start"))


def log_tail_search(
    spark: SparkSession,
    data_dir: str,
    tail: int = 500,
    level: str | None = "ERROR",
    trace_fragment: str | None = "a",
    search: str | None = "timeout",
) -> DataFrame:
    """Search each log file's tail by level, trace ID substring and case-insensitive message text.

    The tail is selected before filtering, so the result reflects recent activity. Set a filter
    to ``None`` to disable it.
    """
    lines_df = LOG_LINES.scan(spark, data_dir)
    tail_starts_df = get_tail_start_lines(lines_df, tail)
    if level is not None and level.isalnum():
        lines_df = lines_df.filter(may_contain_keywords("line_text", [level]))
    in_tail = F.col("line_no") >= F.col("tail_start")
    tail_df = lookup(lines_df, tail_starts_df, ["file_path"], "inner").filter(in_tail)
    records_df = parse_log_records(
        tail_df, {name: name for name in ("level", *_DISPLAY_FIELDS)}
    )
    if level is not None:
        records_df = records_df.filter(F.col("level") == level)
    if trace_fragment is not None:
        records_df = records_df.filter(F.col("trace_id").contains(trace_fragment))
    if search is not None:
        records_df = records_df.filter(F.lower("message").contains(search.lower()))
    return records_df.drop("level").distinct().fillna("")
