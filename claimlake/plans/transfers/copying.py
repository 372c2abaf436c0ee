"""Download attachments and store each file once at its target path in the lake."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from claimlake.functions.error_classes import (
    EXCEPTION_MARKERS,
    PERMANENT,
    TRANSIENT,
    UNKNOWN,
    classify_by_markers,
    http_class,
)
from claimlake.functions.expressions import (
    first_match,
    is_true,
    let,
    alias_columns,
    build_struct,
)
from claimlake.functions.file_types import (
    accepted_types,
    validate_file_type,
    normalize_mime_type,
    extract_url_extension,
)
from claimlake.functions.redaction import redact_text
from claimlake.functions.signed_urls import parse_url_validity, detect_signature_type
from claimlake.functions.text import render_template, shortened, trim_whitespace
from claimlake.functions.urls import parse_url_parts, validate_url
from claimlake.operators.conform import conform_to_schema
from claimlake.operators.frames import (
    checkpoint,
    with_columns_evaluated_once,
    split_rejected,
    union_by_name,
)
from claimlake.operators.joins import lookup, prefilter_by_keys
from claimlake.operators.keyed import last_per_key
from claimlake.plans.quarantine import blank_field_rules
from claimlake.plans.transfers.attempts import in_domain
from claimlake.plans.transfers.uploads import lake_location
from claimlake.settings import DEFAULTS, Settings
from claimlake.site import Site
from claimlake.sources.inputs import DOMAINS, TRANSFER_ATTEMPTS
from claimlake.sources.remote import Client, copy_files, https_get
from claimlake.sources.tables import TableSpec
from claimlake.streaming.microbatch import MicroBatch, create_per_run_batch

TRANSFER_LOG = TableSpec("transfers/transfer_log")

TASK_COLUMNS = (
    "source_domain",
    "media_id",
    "trace_id",
    "url",
    "blob_path",
    "requested_at",
)

# Empty, "." or ".." segments, backslashes and control characters could allow path traversal.
_UNSAFE_PATH_PATTERN = r"(?:\A|/)\.{0,2}(?:/|\z)|[\\\p{Cntrl}]"
_COPY_RESULT_SCHEMA = (
    "http_status int, content_type string, stored_bytes bigint, error string"
)
_LOG_SCHEMA = """
    source_domain string, media_id string, trace_id string, location string, outcome string,
    reason string, error_category string, stored_bytes bigint, http_status int, content_type string
"""


def validate_tasks(tasks: DataFrame) -> DataFrame:
    """Add each task's ``location`` and ``extension``, and a ``reason`` if it fails validation."""
    with_url_parts = tasks.withColumn("url", trim_whitespace("url")).withColumn(
        "pieces", parse_url_parts("url")
    )
    with_url_checks = with_columns_evaluated_once(
        with_url_parts,
        url_verdict=validate_url("pieces"),
        extension=extract_url_extension("pieces"),
        validity=parse_url_validity("url", detect_signature_type("url")),
    )
    file_type_status = validate_file_type("extension", F.lit(None).cast("string"))
    reason = first_match(
        *blank_field_rules(["media_id", "blob_path"]),
        (trim_whitespace("blob_path").rlike(_UNSAFE_PATH_PATTERN), "unsafe_path"),
        (F.col("url_verdict") != "ok", F.col("url_verdict")),
        (file_type_status != "ok", file_type_status),
    )
    derived_columns = {
        "location": lake_location(),
        "extension": "extension",
        "looks_expired": is_true(F.col("validity.expires_at") <= F.col("requested_at")),
        "reason": reason,
    }
    return with_url_checks.select(*tasks.columns, *alias_columns(derived_columns))


def _resolve_path_collisions(
    valid_tasks: DataFrame, transfer_log: DataFrame | None
) -> DataFrame:
    """Assign unique paths to different files that have the same target path.

    The file that requested the path first keeps it. Any other file gets a hash of its media ID
    inserted before the extension.
    """
    path_requests = valid_tasks.select(
        "location", build_struct("requested_at", "media_id").alias("claim")
    )
    if transfer_log is not None:
        logged = prefilter_by_keys(
            transfer_log.filter("outcome != 'refused'"), valid_tasks.select("location")
        )
        top_priority_request = build_struct(
            requested_at=F.lit(None).cast("timestamp"), media_id="media_id"
        )
        path_requests = path_requests.union(
            logged.select("location", top_priority_request)
        )
    path_owners = path_requests.groupBy("location").agg(
        F.min("claim")["media_id"].alias("_owner")
    )
    replacement = F.concat(
        F.lit("$1~"), F.sha2("media_id", 256).substr(1, 16), F.lit("$2")
    )
    suffixed_path = F.regexp_replace(
        trim_whitespace("blob_path"), F.lit(r"(?s)\A(.*?)(\.[^./]*)?\z"), replacement
    )
    path = F.when(F.col("media_id") == F.col("_owner"), F.col("blob_path")).otherwise(
        suffixed_path
    )
    resolved_tasks = lookup(valid_tasks, path_owners, ["location"]).withColumn(
        "blob_path", path
    )
    return resolved_tasks.withColumn("location", lake_location()).drop("_owner")


def _copy_files(valid_tasks: DataFrame, root_dir: str, client: Client) -> DataFrame:
    """Download one file per location, using its latest task's URL, and return the outcomes."""
    files = last_per_key(valid_tasks, ["location"], ("requested_at", "media_id", "url"))
    files = files.withColumn("accepted_types", accepted_types("extension"))
    # Rows are small but slow to process, so fix the partition count to avoid coalescing by size.
    repartitioned = files.repartition(
        files.sparkSession.sparkContext.defaultParallelism * 2, "location"
    )
    copy_results = repartitioned.mapInArrow(
        partial(copy_files, client, root_dir),
        f"{files.schema.toDDL()}, {_COPY_RESULT_SCHEMA}",
    )
    is_failed = F.col("stored_bytes").isNull()
    status = F.col("http_status")
    has_error = F.col("error").isNotNull()
    # Only the platform re-signs its URLs, so an expired URL is only retryable in that domain.
    is_expired = F.col("looks_expired") & ~is_true(status == 200)
    is_renewable = in_domain("platform")
    reason = first_match(
        (is_failed & is_expired, "link_expired"),
        (has_error, let(redact_text("error"), shortened)),
        (status != 200, render_template("http_{http_status}")),
        (
            is_failed,
            validate_file_type("extension", normalize_mime_type("content_type")),
        ),
    )
    category = first_match(
        (is_failed & is_expired, F.when(is_renewable, TRANSIENT).otherwise(PERMANENT)),
        (has_error, classify_by_markers("error", EXCEPTION_MARKERS, UNKNOWN)),
        (status != 200, http_class(status)),
        (is_failed, PERMANENT),
    )
    return copy_results.select(
        "location",
        F.when(is_failed, "failed").otherwise("stored").alias("outcome"),
        reason.alias("reason"),
        category.alias("error_category"),
        "stored_bytes",
        "http_status",
        "content_type",
    )


def transfer_files(
    tasks: DataFrame, batch: MicroBatch, client: Client | None = https_get
) -> DataFrame:
    """Copy each task's file into the lake's ``files`` directory; log and return the outcomes.

    ``tasks`` must contain ``TASK_COLUMNS``; extra columns are passed through to the client. URLs
    and file names are validated before a request is made, but URL expiry is enforced by the host.
    Tasks for the same file share one download and already stored files are skipped, so transfers
    are idempotent across reruns and executor loss. Without a client, tasks stay ``pending``.
    """
    valid_tasks, rejected_tasks = split_rejected(checkpoint(validate_tasks(tasks)))
    resolved_tasks = checkpoint(
        _resolve_path_collisions(valid_tasks, batch.stored(TRANSFER_LOG))
    )
    if client is None:
        task_results = resolved_tasks.withColumn("outcome", F.lit("pending"))
    else:
        copy_results = checkpoint(
            _copy_files(resolved_tasks, f"{batch.site.lake_dir}/files", client)
        )
        task_results = lookup(resolved_tasks, copy_results, ["location"])
    rejection_columns = {
        "outcome": F.lit("refused"),
        "error_category": F.lit(PERMANENT),
    }
    outcomes = union_by_name(
        [task_results, rejected_tasks.withColumns(rejection_columns)]
    )
    batch.emit(TRANSFER_LOG, _to_log_rows(outcomes))
    return outcomes


def _to_log_rows(outcomes: DataFrame) -> DataFrame:
    return conform_to_schema(outcomes, StructType.fromDDL(_LOG_SCHEMA))


def attempted_tasks(attempts: DataFrame) -> DataFrame:
    """Return every attempted task in both domains, with the URL of its latest attempt."""
    normalized_columns = {
        "source_domain": F.lower("source_domain"),
        "requested_at": F.col("finished_at"),
    }
    domain_attempts = attempts.withColumns(normalized_columns).filter(
        F.col("source_domain").isin(*DOMAINS)
    )
    task_key = ("source_domain", "media_id", "blob_path")
    order_by = ("requested_at", "attempt_id")
    return last_per_key(
        domain_attempts.select(*TASK_COLUMNS, "attempt_id"), task_key, order_by
    ).drop("attempt_id")


def attachment_file_transfer(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    client: Client | None = None,
) -> DataFrame:
    """Validate the tasks in both domains, assign each file a unique path and download it.

    Returns one row per task. Downloading requires a ``client`` such as ``remote.https_get``.
    Without one, no external requests are made and each task is ``refused`` or ``pending``.
    """
    site = Site(spark, data_dir, settings)
    tasks = attempted_tasks(site.read(TRANSFER_ATTEMPTS))
    with create_per_run_batch(site, "attachment-file-transfer") as batch:
        return _to_log_rows(transfer_files(tasks, batch, client))
