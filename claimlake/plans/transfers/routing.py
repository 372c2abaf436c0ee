"""Routing download attempts to upload, a delayed retry or the dead letters."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlake.functions.error_classes import TRANSIENT, UNKNOWN
from claimlake.functions.expressions import first_match, is_true, build_struct
from claimlake.functions.retries import (
    route_failure,
    normalize_retry_count,
    retry_due_at,
)
from claimlake.functions.text import (
    contains_any,
    null_if_empty,
    coalesce_text,
    shortened,
    trim_whitespace,
)
from claimlake.operators.frames import union_by_name
from claimlake.operators.joins import lookup, prefilter_by_keys
from claimlake.operators.messages import to_messages
from claimlake.plans.platform.api import get_latest_links
from claimlake.plans.recovery.letters import dead_letters, build_retry_messages
from claimlake.plans.transfers.attempts import build_attempt_worker, in_domain
from claimlake.settings import DEFAULTS, Settings
from claimlake.site import Site
from claimlake.sources.inputs import PROJECT_LISTINGS
from claimlake.sources.tables import TableSpec
from claimlake.streaming.microbatch import MicroBatch
from claimlake.streaming.workers import drain

ESTIMATE_ROUTES = TableSpec("estimate/download_routes")
CACHED_FILES = TableSpec("estimate/cached_files")
DOWNLOAD_RESULTS = TableSpec("estimate/download_results")
PLATFORM_ROUTES = TableSpec("platform/download_routes")

# Markers in an error text which suggest that a signed link has run out.
EXPIRED_LINK_MARKERS = ("403", "forbidden", "expired", "access denied", "unauthorized")
ORIGINAL_URL_LIMIT = 200
ATTEMPT_IDS = ("attempt_id", "trace_id", "media_id")


def retries_table(domain: str) -> TableSpec:
    return TableSpec(f"{domain}/download_retries")


def dead_letters_table(domain: str) -> TableSpec:
    return TableSpec(f"{domain}/download_dead_letters")


def _classify_attempts(attempts: DataFrame) -> DataFrame:
    """Add ``category``, ``retries``, ``last_error`` and the ``route`` that follows from them."""
    failed = ~F.col("downloaded")
    described = attempts.withColumns(
        {
            "category": F.when(failed, coalesce_text("error_category", UNKNOWN)),
            "retries": normalize_retry_count("retry_count"),
            "last_error": F.when(
                failed,
                shortened(
                    coalesce_text(null_if_empty("error_message"), "Download failed")
                ),
            ),
        }
    )
    return described.withColumn(
        "route",
        F.when(failed, route_failure("category", "retries")).otherwise("cached"),
    )


def _with_retry_schedule(routed: DataFrame) -> DataFrame:
    retried = F.col("route").startswith("retry")
    return routed.withColumns(
        {
            "next_retry_count": F.when(retried, F.col("retries") + 1),
            "retry_at": F.when(retried, retry_due_at("finished_at", "retries")),
        }
    )


def route_estimate_attempts(attempts: DataFrame) -> DataFrame:
    """Add each attempt's route, its next try if any, and the status of its result record."""
    route = F.col("route")
    status = first_match(
        (route == "dlq_permanent", "failed_permanent"),
        (~route.isin("cached", "held"), "failed"),
    )
    return _with_retry_schedule(_classify_attempts(attempts)).withColumn(
        "result_status", status
    )


def route_platform_failures(failures: DataFrame, listings: DataFrame) -> DataFrame:
    """Route failed attempts, swapping links that seem expired for the freshest listed ones.

    Retrying an expired link cannot work, so a task for which no fresh link exists is given up.
    """
    judged = _classify_attempts(failures)
    seems_expired = is_true(
        (F.col("route") == "retry")
        & F.col("category").isin(TRANSIENT, UNKNOWN)
        & contains_any(F.lower("error_message"), EXPIRED_LINK_MARKERS)
    )
    file = {
        "project_id": trim_whitespace("owner_id"),
        "media_id": trim_whitespace("media_id"),
    }
    found = F.col("fresh_url").isNotNull()
    looked_up = lookup(
        judged.filter(seems_expired), get_latest_links(listings, "fresh_url"), file
    )
    refreshed = looked_up.withColumns(
        {
            "route": F.when(found, "retry_refreshed").otherwise("dlq_refresh_failed"),
            "original_url": F.when(found, F.substring("url", 1, ORIGINAL_URL_LIMIT)),
        }
    )
    routed = union_by_name([refreshed, judged.filter(~seems_expired)])
    return _with_retry_schedule(routed).withColumn(
        "download_url", F.coalesce("fresh_url", "url")
    )


def _emit_failures(
    routed: DataFrame, batch: MicroBatch, domain: str, task: Column, next_task: Column
) -> None:
    retries = build_retry_messages(
        routed.filter(F.col("route").startswith("retry")),
        domain,
        task=next_task.withField("retry_count", F.col("next_retry_count")),
        due_at=F.col("retry_at"),
        category=F.col("category"),
        target="downloads-pending",
        worker_type="download_worker",
    )
    letters = dead_letters(
        routed.filter(F.col("route").startswith("dlq_")),
        domain,
        task=task,
        error=F.col("last_error"),
        category=F.col("category"),
        retries=F.col("retries"),
        failed_at=F.col("finished_at"),
    )
    batch.emit(retries_table(domain), retries)
    batch.emit(dead_letters_table(domain), letters)


def _failure_metadata(*extra: str) -> Column:
    return build_struct("last_error", "retry_at", *extra, error_category="category")


def _route_estimates(attempts: DataFrame, batch: MicroBatch) -> None:
    routed = route_estimate_attempts(attempts)
    decision = (
        "route",
        "category",
        "next_retry_count",
        "retry_at",
        "result_status",
        "last_error",
    )
    batch.emit(ESTIMATE_ROUTES, routed.select(*ATTEMPT_IDS, *decision))

    file = ("trace_id", "media_id", "blob_path", "file_type", "status_subtype")
    renamed = {
        "attachment_url": "url",
        "assignment_id": "owner_id",
        "retry_count": "retries",
    }
    task = build_struct(*file, "attempt_id", **renamed)
    _emit_failures(
        routed, batch, "estimate", task, task.withField("metadata", _failure_metadata())
    )

    cached = build_struct(
        *file,
        "content_type",
        **renamed,
        bytes_downloaded="byte_count",
        downloaded_at="finished_at",
    )
    batch.emit(
        CACHED_FILES,
        to_messages(
            routed.filter("downloaded"), "estimate-downloads-cached", "trace_id", cached
        ),
    )
    result = build_struct(
        *file,
        "http_status",
        **renamed,
        status="result_status",
        error_message="last_error",
        created_at="finished_at",
    )
    reported = routed.filter(F.col("result_status").isNotNull())
    batch.emit(
        DOWNLOAD_RESULTS,
        to_messages(reported, "estimate-downloads-results", "trace_id", result),
    )


def _route_platform(failures: DataFrame, batch: MicroBatch) -> None:
    projects = failures.select(trim_whitespace("owner_id").alias("project_id"))
    listings = prefilter_by_keys(batch.site.read(PROJECT_LISTINGS), projects)
    routed = batch.cache(route_platform_failures(failures, listings))
    decision = (
        "category",
        "route",
        "download_url",
        "original_url",
        "next_retry_count",
        "retry_at",
    )
    batch.emit(PLATFORM_ROUTES, routed.select(*ATTEMPT_IDS, *decision))

    file = (
        "trace_id",
        "media_id",
        "download_url",
        "blob_path",
        "file_name",
        "file_type",
    )
    task = build_struct(
        *file, "attempt_id", project_id="owner_id", retry_count="retries"
    )
    _emit_failures(
        routed,
        batch,
        "platform",
        task,
        task.withField("metadata", _failure_metadata("original_url")),
    )


ESTIMATE_ROUTER = build_attempt_worker(
    "estimate-download-router",
    lambda attempts: attempts.filter(in_domain("estimate")),
    _route_estimates,
)
PLATFORM_ROUTER = build_attempt_worker(
    "platform-download-router",
    lambda attempts: attempts.filter(in_domain("platform") & ~F.col("downloaded")),
    _route_platform,
)


def estimate_download_routing(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Stream estimate download attempts to upload, retry or dead letters; return the routes.

    Every attempt takes exactly one route. A permanent error or a used-up ladder ends in the dead
    letters, an open circuit holds the task without spending a retry, and any other failure is
    retried later. Each route has its own output; the result has one row per attempt.
    """
    site = Site(spark, data_dir, settings)
    drain(site, ESTIMATE_ROUTER)
    return site.table(ESTIMATE_ROUTES).read().drop("trace_id")


def platform_download_routing(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Route failed platform downloads, with fresh links for expired ones; return the routes.

    Platform links are signed for minutes, so an error that suggests expiry is only worth a retry
    with the latest listed link. One row per failed attempt.
    """
    site = Site(spark, data_dir, settings)
    drain(site, PLATFORM_ROUTER)
    return site.table(PLATFORM_ROUTES).read().drop("trace_id", "media_id")
