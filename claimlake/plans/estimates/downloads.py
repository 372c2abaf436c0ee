"""Fan out enrichment tasks into one download task per attachment."""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlake.functions.expressions import first_match
from claimlake.functions.file_types import name_extension
from claimlake.functions.identifiers import uuid5
from claimlake.functions.redaction import redact_url
from claimlake.functions.text import null_if_empty, coalesce_text, render_template
from claimlake.functions.urls import parse_url_parts, validate_url
from claimlake.operators.frames import with_columns_evaluated_once, split_rejected
from claimlake.plans.estimates.ingest import ENRICHMENT_TASKS, read_tasks
from claimlake.settings import DEFAULTS, Settings
from claimlake.site import Site
from claimlake.sources.inputs import POSITION
from claimlake.sources.tables import TableSpec
from claimlake.streaming.microbatch import MicroBatch, create_one_time_batch
from claimlake.streaming.topics import Topic

DOWNLOAD_TASKS = Topic(
    "estimate-downloads-pending",
    key="trace_id",
    schema="""
    partition_id bigint, msg_offset bigint, position int, trace_id string, media_id string,
    attachment_url string, blob_path string, file_type string, status_subtype string,
    assignment_id string, estimate_version string, original_timestamp timestamp, retry_count int
    """,
)
REJECTED_URLS = TableSpec("estimate/refused_urls")

MEDIA_ID_NAMESPACE = uuid.UUID("63b5635e-4ed0-53e3-9381-ab45f5a83235")


def check_attachments(tasks: DataFrame) -> DataFrame:
    """Return one row per attachment URL with its ``path``, and a ``reason`` if it is rejected."""
    exploded = tasks.select(
        "*", F.posexplode("attachments").alias("index", "attachment_url")
    )
    parsed = with_columns_evaluated_once(
        exploded.drop("attachments"), pieces=parse_url_parts("attachment_url")
    )
    validated = parsed.withColumns(
        {"verdict": validate_url("pieces"), "path": F.col("pieces.path")}
    )
    reason = first_match(
        (F.col("verdict") != "ok", F.col("verdict")),
        (F.col("path").endswith("."), "empty_extension"),
    )
    attachments = validated.withColumns(
        {"position": F.col("index") + 1, "reason": reason}
    )
    return attachments.drop("index", "pieces", "verdict")


def _filename_tag() -> Column:
    """Return the subtype's filename tag, if any, so that document versions do not collide."""
    subtype = F.col("status_subtype")
    version_tag = F.concat(
        coalesce_text(null_if_empty("estimate_version"), "unknown"), F.lit("_")
    )
    return first_match(
        (subtype == "firstNoticeOfLossReceived", "FNOL_"),
        (subtype == "estimatePackageReceived", version_tag),
        default="",
    )


def download_tasks(valid_attachments: DataFrame) -> DataFrame:
    """Build a download task per valid attachment, with a deterministic media id and blob path."""
    file_name = coalesce_text(
        null_if_empty(F.substring_index("path", "/", -1)), "unknown"
    )
    stem = F.regexp_replace("file_name", r"\.[^.]*\z", "")
    extension = name_extension("file_name")
    blob_path = F.concat(
        render_template("{status_subtype}/{assignment_id}/{trace_id}/{assignment_id}_"),
        _filename_tag(),
        F.concat_ws(".", stem, F.lower(extension)),
    )
    return valid_attachments.withColumn("file_name", file_name).select(
        *POSITION,
        "position",
        "trace_id",
        uuid5(MEDIA_ID_NAMESPACE, render_template("{trace_id}:{attachment_url}")).alias(
            "media_id"
        ),
        "attachment_url",
        blob_path.alias("blob_path"),
        coalesce_text(F.upper(extension), "UNKNOWN").alias("file_type"),
        "status_subtype",
        "assignment_id",
        "estimate_version",
        "original_timestamp",
        F.lit(0).alias("retry_count"),
    )


def _enrich(tasks: DataFrame, batch: MicroBatch) -> None:
    valid, rejected = split_rejected(
        batch.cache(check_attachments(tasks.drop("event_id")))
    )
    DOWNLOAD_TASKS.publish(batch, download_tasks(valid))
    url_without_userinfo = F.regexp_replace("attachment_url", r"://[^/?#]*@", "://")
    safe_url = redact_url(url_without_userinfo).alias("safe_url")
    batch.emit(
        REJECTED_URLS,
        rejected.select(*POSITION, "position", "trace_id", safe_url, "reason"),
    )


ENRICHER = ENRICHMENT_TASKS.consumer("estimate-enricher", _enrich)


def estimate_download_tasks(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Create one download task per valid attachment URL in the deduplicated estimate events.

    URLs on disallowed hosts are recorded with their rejection reason and with secrets redacted.
    """
    site = Site(spark, data_dir, settings)
    with create_one_time_batch(site, "estimate-download-tasks") as batch:
        _enrich(read_tasks(spark, data_dir), batch)
    return DOWNLOAD_TASKS.read(site)
