"""Download audits: URL safety, file type validation and signed URL expiry."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlake.functions.expressions import first_match, is_true
from claimlake.functions.file_types import (
    validate_file_type,
    normalize_mime_type,
    extract_url_extension,
)
from claimlake.functions.json_text import may_contain_keywords
from claimlake.functions.signed_urls import parse_url_validity, detect_signature_type
from claimlake.functions.text import trim_whitespace
from claimlake.functions.urls import ALLOWED_HOSTS, parse_url_parts, validate_url
from claimlake.operators.frames import with_columns_evaluated_once
from claimlake.plans.estimates.events import with_event_fields
from claimlake.plans.platform.api import MEDIA_KEY, get_latest_links
from claimlake.settings import DEFAULTS, Settings
from claimlake.sources.inputs import (
    ESTIMATE_MESSAGES,
    POSITION,
    PROJECT_LISTINGS,
    TRANSFER_ATTEMPTS,
)


def attachment_url_audit(
    spark: SparkSession, data_dir: str, allowed_hosts: Sequence[str] = ALLOWED_HOSTS
) -> DataFrame:
    """Validate each attachment URL against the rules that block unsafe or internal hosts.

    URLs are untrusted input, so a worker that fetched them unchecked could be made to call the
    cloud metadata service (SSRF). Returns one row per URL, with its host and the first rule it
    violates.
    """
    messages = ESTIMATE_MESSAGES.read(spark, data_dir).filter(
        may_contain_keywords("body", ["attachments"])
    )
    events = with_event_fields(messages, "attachments")
    links = events.select(*POSITION, F.posexplode("attachments").alias("index", "url"))
    return with_columns_evaluated_once(links, pieces=parse_url_parts("url")).select(
        *POSITION,
        (F.col("index") + 1).alias("position"),
        "pieces.host",
        validate_url("pieces", allowed_hosts).alias("verdict"),
    )


def file_type_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each downloaded file's extension and content type are allowed and consistent.

    Flags cases such as an executable labelled as an image. Returns one row per attempt with a
    completed download.
    """
    downloads = TRANSFER_ATTEMPTS.read(spark, data_dir).filter("downloaded")
    distinct_df = downloads.select("attempt_id", "url", "content_type").distinct()
    file_types = with_columns_evaluated_once(
        distinct_df, pieces=parse_url_parts(trim_whitespace("url"))
    ).select(
        "attempt_id",
        extract_url_extension("pieces").alias("extension"),
        normalize_mime_type("content_type").alias("mime"),
    )
    return file_types.withColumn("verdict", validate_file_type("extension", "mime"))


def with_link_validity(df: DataFrame, url_col: str) -> DataFrame:
    """Add ``url_type``, ``signed_at``, ``expires_at``, ``ttl_seconds`` and ``parse_error``."""
    classified_df = df.withColumn("url_type", detect_signature_type(url_col))
    parsed_df = with_columns_evaluated_once(
        classified_df,
        _validity=parse_url_validity(trim_whitespace(url_col), "url_type"),
    )
    return parsed_df.select(*classified_df.columns, "_validity.*")


def signed_url_expiry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the TTL of each attempt's signed URL and whether it had expired by ``finished_at``.

    A high number of expired URLs indicates that queue wait times exceed the URL TTL.
    """
    attempts = TRANSFER_ATTEMPTS.read(spark, data_dir).select(
        "attempt_id", "finished_at", "url"
    )
    is_expired = is_true(F.col("finished_at") >= F.col("expires_at")).alias("expired")
    return with_link_validity(attempts.distinct(), "url").select(
        "attempt_id",
        "url_type",
        "signed_at",
        "expires_at",
        "ttl_seconds",
        is_expired,
        "parse_error",
    )


def expiring_media_links(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    within: timedelta = timedelta(hours=1),
) -> DataFrame:
    """Report the expiry state and expiry time of each platform file's latest URL.

    A file whose URL is ``expired`` or ``expiring`` needs a new listing before its next download.
    """
    now = settings.now()
    expires_at = F.col("expires_at")
    state = first_match(
        (F.col("url").isNull(), "no_link"),
        (expires_at.isNull(), "unknown"),
        (expires_at <= now, "expired"),
        (expires_at <= now + within, "expiring"),
        default="valid",
    )
    links = with_link_validity(
        get_latest_links(PROJECT_LISTINGS.read(spark, data_dir), "url"), "url"
    )
    return links.select(
        *MEDIA_KEY, "url_type", "signed_at", "expires_at", state.alias("state")
    )
