"""Derive the storage location and upload result for each downloaded file."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlake.functions.expressions import first_match, coalesce_zero, translate
from claimlake.functions.text import ERROR_TEXT_LIMIT, clean, trim_whitespace
from claimlake.operators.frames import split_rejected
from claimlake.plans.quarantine import quarantine, read_quarantine
from claimlake.plans.transfers.attempts import build_attempt_worker, invalid_reason
from claimlake.settings import DEFAULTS, Settings
from claimlake.site import Site
from claimlake.streaming.microbatch import MicroBatch
from claimlake.streaming.topics import Topic
from claimlake.streaming.workers import drain

UPLOAD_RESULTS = Topic(
    "upload-results",
    key="trace_id",
    schema="""
    attempt_id bigint, media_id string, trace_id string, status string, location string,
    bytes_uploaded bigint, error_message string, created_at timestamp
    """,
)

BASE_LOCATIONS = {"estimate": "lake/estimate", "platform": "lake/platform"}
FALLBACK_LOCATION = "lake/shared"


def lake_location() -> Column:
    """Build a file's lake path from its domain's base location and its ``blob_path``."""
    base_path = translate(F.lower("source_domain"), BASE_LOCATIONS, FALLBACK_LOCATION)
    return F.concat(base_path, F.lit("/"), trim_whitespace("blob_path"))


def upload_records(attempts: DataFrame) -> DataFrame:
    """Build a result record for each upload, with a ``reason`` if it fails validation."""
    reason = invalid_reason(
        ("media_id", "trace_id", "url", "blob_path"), ("byte_count",)
    )
    status = first_match(
        (F.col("reason").isNotNull(), "invalid"),
        (F.col("upload_error").isNotNull(), "failed_permanent"),
        default="completed",
    )
    classified = (
        attempts.filter("downloaded")
        .withColumn("reason", reason)
        .withColumn("status", status)
    )
    status = F.col("status")
    error = F.substring("upload_error", 1, ERROR_TEXT_LIMIT)
    return classified.select(
        "attempt_id",
        clean("media_id").alias("media_id"),
        clean("trace_id").alias("trace_id"),
        "status",
        F.when(status != "invalid", lake_location()).alias("location"),
        coalesce_zero(F.when(status == "completed", F.col("byte_count"))).alias(
            "bytes_uploaded"
        ),
        F.when(status == "failed_permanent", error).alias("error_message"),
        F.col("finished_at").alias("created_at"),
        "reason",
    )


def _report_uploads(records: DataFrame, batch: MicroBatch) -> None:
    valid, invalid = split_rejected(records)
    UPLOAD_RESULTS.publish(batch, valid)
    quarantine(batch, invalid)


UPLOAD_REPORTER = build_attempt_worker(
    "upload-reporter", upload_records, _report_uploads
)


def upload_results(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Stream downloads from all domains and return their upload results, including invalid ones.

    Each result holds the file's lake location and upload status. Domains without a configured
    location use the shared fallback. The output has one row per successful download attempt.
    """
    site = Site(spark, data_dir, settings)
    drain(site, UPLOAD_REPORTER)
    return UPLOAD_RESULTS.read(site).unionByName(
        read_quarantine(site, UPLOAD_REPORTER).drop("reason")
    )
