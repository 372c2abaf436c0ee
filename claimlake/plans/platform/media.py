"""Join file events to media items from the API listings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlake.functions.error_classes import PERMANENT
from claimlake.functions.expressions import is_true, alias_columns
from claimlake.functions.text import clean, render_template
from claimlake.operators.joins import lookup
from claimlake.plans.platform.api import MEDIA_FIELDS, MEDIA_KEY, get_latest_media
from claimlake.plans.platform.events import read_tasks
from claimlake.plans.platform.kinds import FILE_ADDED
from claimlake.settings import DEFAULTS, Settings
from claimlake.site import Site
from claimlake.sources.inputs import POSITION, PROJECT_LISTINGS
from claimlake.sources.instalments import event_audit_timestamps
from claimlake.sources.tables import TableSpec
from claimlake.streaming.microbatch import MicroBatch, create_one_time_batch
from claimlake.streaming.topics import Topic

MEDIA_TABLE = TableSpec("entities/media")
MISSING_MEDIA = TableSpec("platform/missing_media")
DOWNLOAD_TASKS = Topic(
    "platform-downloads-pending",
    key="trace_id",
    schema="""
    partition_id bigint, msg_offset bigint, trace_id string, project_id string, media_id string,
    download_url string, blob_path string, file_name string, file_type string,
    expires_at string, retry_count int
    """,
)

MEDIA_NOT_FOUND = "media_not_found"
MEDIA_COLUMNS = (*POSITION, "trace_id", *MEDIA_KEY, *MEDIA_FIELDS)
DOWNLOAD_FIELDS = ("full_download_link", "file_name", "file_type", "expires_at")


def match_files(tasks: DataFrame, media: DataFrame) -> DataFrame:
    """Join file events to their cleaned media columns, flagging matches with ``is_listed``."""
    cleaned_columns = {
        name: clean(name) for name in media.columns if name in MEDIA_FIELDS
    }
    media_items = media.withColumns({**cleaned_columns, "is_listed": F.lit(True)})
    events = tasks.filter(F.col("event_type") == FILE_ADDED).drop(*cleaned_columns)
    return lookup(events, media_items, MEDIA_KEY).withColumn(
        "is_listed", is_true("is_listed")
    )


def read_files(site: Site, *columns: str) -> DataFrame:
    """Read the accepted file events from the raw log and join the given media columns."""
    media = get_latest_media(site.read(PROJECT_LISTINGS), *columns)
    return match_files(read_tasks(site, FILE_ADDED), media)


def download_tasks(files: DataFrame) -> DataFrame:
    """Build a download task for each matched file that has a download link."""
    blob_name = F.coalesce("file_name", render_template("media_{media_id}"))
    return files.filter(F.col("full_download_link").isNotNull()).select(
        *POSITION,
        "trace_id",
        *MEDIA_KEY,
        F.col("full_download_link").alias("download_url"),
        F.concat(render_template("{project_id}/media/"), blob_name).alias("blob_path"),
        "file_name",
        "file_type",
        "expires_at",
        F.lit(0).alias("retry_count"),
    )


def emit_media(files: DataFrame, batch: MicroBatch) -> None:
    """Append matched files to the media table and record unmatched ones as permanent failures."""
    matched = files.filter("is_listed").select(
        *MEDIA_COLUMNS, "fetch_id", *alias_columns(event_audit_timestamps())
    )
    batch.emit(MEDIA_TABLE, matched)
    error_columns = alias_columns(
        {"error": F.lit(MEDIA_NOT_FOUND), "error_category": F.lit(PERMANENT)}
    )
    unmatched = files.filter(~F.col("is_listed"))
    batch.emit(
        MISSING_MEDIA,
        unmatched.select(*POSITION, "trace_id", *MEDIA_KEY, *error_columns),
    )


def media_table_append(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Append a media row for each file event that matches an API listing and return the table.

    A file event only identifies the file; its metadata comes from the latest listing containing it.
    A file missing from the listings is a permanent failure, since a retry would not find it.
    """
    site = Site(spark, data_dir, settings)
    with create_one_time_batch(site, "media-table-append") as batch:
        emit_media(batch.cache(read_files(site, *MEDIA_FIELDS, "fetch_id")), batch)
    return site.table(MEDIA_TABLE).read().select(*MEDIA_COLUMNS)


def platform_download_tasks(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish one download task for each platform file event that has a download link.

    Links are re-signed in every listing, so each task uses the latest one. Tasks are published
    as JSON messages keyed by trace ID, then read back from the topic and returned.
    """
    site = Site(spark, data_dir, settings)
    with create_one_time_batch(site, "platform-download-tasks") as batch:
        DOWNLOAD_TASKS.publish(
            batch, download_tasks(read_files(site, *DOWNLOAD_FIELDS))
        )
    return DOWNLOAD_TASKS.read(site)
