"""Inventory tables of attachments that are stored in the lake or have permanently failed."""

from dataclasses import replace
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlake.functions.error_classes import PERMANENT
from claimlake.functions.expressions import coalesce_zero
from claimlake.functions.text import null_if_empty, coalesce_text, shortened
from claimlake.functions.times import utc_date
from claimlake.operators.keyed import last_non_null_per_key, last_per_key
from claimlake.operators.merge import MergeRule, latest_wins_rule
from claimlake.plans.transfers.attempts import (
    accept_results,
    build_attempt_worker,
    in_domain,
    is_stored,
)
from claimlake.settings import DEFAULTS, Settings
from claimlake.site import Site
from claimlake.sources.inputs import TRANSFER_ATTEMPTS
from claimlake.sources.instalments import get_load_increments
from claimlake.sources.tables import TableSpec
from claimlake.streaming.microbatch import MicroBatch
from claimlake.streaming.workers import drain

INVENTORY = TableSpec("estimate/attachments", partition_by=("event_date",))
FAILED_ATTACHMENTS = TableSpec(
    "estimate/failed_attachments", merge=MergeRule(("media_id",))
)
PLATFORM_ATTACHMENTS = TableSpec(
    "platform/attachments",
    merge=latest_wins_rule(["media_id"], ["updated_at", "attempt_id"]),
)

_ESTIMATE_REQUIRED_COLUMNS = (
    "media_id",
    "trace_id",
    "url",
    "blob_path",
    "status_subtype",
    "file_type",
    "owner_id",
)
_ESTIMATE_COUNT_COLUMNS = ("byte_count", "retry_count")
_PLATFORM_REQUIRED_COLUMNS = ("media_id", "owner_id", "url", "blob_path", "trace_id")


def _filter_stored_files(attempts: DataFrame, domain: str) -> DataFrame:
    return attempts.filter(in_domain(domain) & is_stored())


def _write_inventory(stored: DataFrame, batch: MicroBatch) -> None:
    records = accept_results(
        stored, batch, _ESTIMATE_REQUIRED_COLUMNS, _ESTIMATE_COUNT_COLUMNS
    ).select(
        "attempt_id",
        "media_id",
        "trace_id",
        F.col("url").alias("attachment_url"),
        "blob_path",
        "file_type",
        "status_subtype",
        F.col("owner_id").alias("assignment_id"),
        coalesce_zero("byte_count").alias("bytes_downloaded"),
        F.col("finished_at").alias("downloaded_at"),
        utc_date("finished_at").alias("event_date"),
    )
    batch.emit(INVENTORY, records)


def _filter_permanent_failures(attempts: DataFrame) -> DataFrame:
    """Return non-retryable estimate failures: permanent download errors and all failed uploads."""
    upload_failed = F.col("downloaded") & F.col("upload_error").isNotNull()
    is_permanent = upload_failed | (
        ~F.col("downloaded") & (F.col("error_category") == PERMANENT)
    )
    return attempts.filter(in_domain("estimate") & is_permanent)


def _upsert_failures(
    failures: DataFrame, batch: MicroBatch, stamp: datetime | None = None
) -> None:
    error = F.when(F.col("downloaded"), F.col("upload_error")).otherwise(
        F.col("error_message")
    )
    records = accept_results(
        failures, batch, _ESTIMATE_REQUIRED_COLUMNS, _ESTIMATE_COUNT_COLUMNS
    ).select(
        *TRANSFER_ATTEMPTS.order,
        "media_id",
        "trace_id",
        F.col("url").alias("attachment_url"),
        shortened(coalesce_text(null_if_empty(error), "Unknown error")).alias(
            "error_message"
        ),
        F.col("finished_at").alias("failed_at"),
        coalesce_zero("retry_count").alias("retry_count"),
        "http_status",
    )
    latest = last_non_null_per_key(records, ["media_id"], TRANSFER_ATTEMPTS.order)
    batch.emit(
        FAILED_ATTACHMENTS, latest.withColumn("created_at", F.lit(stamp or batch.now))
    )


def _write_platform_attachments(stored: DataFrame, batch: MicroBatch) -> None:
    records = accept_results(
        stored, batch, _PLATFORM_REQUIRED_COLUMNS, ("byte_count",)
    ).select(
        "media_id",
        F.col("owner_id").alias("project_id"),
        coalesce_text("file_name", "").alias("file_name"),
        coalesce_text("file_type", "").alias("file_type"),
        "blob_path",
        coalesce_zero("byte_count").alias("bytes"),
        "trace_id",
        *TRANSFER_ATTEMPTS.order,
    )
    latest = last_per_key(
        records,
        ["media_id"],
        TRANSFER_ATTEMPTS.order,
        created_at=F.min("finished_at"),
        updated_at=F.max("finished_at"),
    )
    batch.emit(PLATFORM_ATTACHMENTS, latest.drop("finished_at"))


INVENTORY_WRITER = build_attempt_worker(
    "estimate-inventory-writer",
    partial(_filter_stored_files, domain="estimate"),
    _write_inventory,
)
FAILURE_WRITER = replace(
    build_attempt_worker(
        "estimate-failure-writer", _filter_permanent_failures, _upsert_failures
    ),
    needs_order=True,
)
ATTACHMENT_WRITER = build_attempt_worker(
    "platform-attachment-writer",
    partial(_filter_stored_files, domain="platform"),
    _write_platform_attachments,
)


def estimate_attachment_inventory(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Stream stored estimate files into the append-only, date-partitioned inventory and return it.

    A file that was transferred twice has two rows. A result with a blank ID or a negative count is
    quarantined, because its file could not be located later.
    """
    site = Site(spark, data_dir, settings)
    drain(site, INVENTORY_WRITER)
    return site.table(INVENTORY).read()


def estimate_failed_attachments(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Upsert permanently failed estimate files, one row per file, and return the table.

    These files must be requested from the sender again; a later success does not remove a row.
    History is backfilled first and the remaining data is merged in. Within each increment, a column
    takes its last non-null value; the second increment then overwrites an existing row except for
    ``created_at``.
    """
    site = Site(spark, data_dir, settings)
    failures = _filter_permanent_failures(site.read(TRANSFER_ATTEMPTS))
    for batch_number, increment in enumerate(get_load_increments(settings)):
        with MicroBatch(
            site, site.backfill("estimate-failed-attachments", batch_number)
        ) as batch:
            deduplicated = TRANSFER_ATTEMPTS.once(
                failures.filter(increment.covers("finished_at"))
            )
            _upsert_failures(batch.cache(deduplicated), batch, increment.stamp)
    return site.table(FAILED_ATTACHMENTS).read()


def platform_attachment_upsert(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Stream stored platform files, upsert each file's latest upload and return the table.

    The latest upload is kept even if results arrive out of order, and ``created_at`` remains the
    time of the first upload.
    """
    site = Site(spark, data_dir, settings)
    drain(site, ATTACHMENT_WRITER)
    return site.table(PLATFORM_ATTACHMENTS).read().drop("attempt_id")
