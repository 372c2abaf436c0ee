"""Built-in attachment download workers, for sites without their own file transfer client.

Attempts are recorded with the ``transfer_attempts`` input schema, so the standard routers and
result writers process them downstream: a failure goes through the retry scheduler or the
dead-letter queue and is redelivered to a downloader.
"""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from claimlake.operators.conform import conform_to_schema
from claimlake.plans.estimates import downloads as estimate_downloads
from claimlake.plans.platform import media as platform_media
from claimlake.plans.recovery import dead_letters, scheduler
from claimlake.plans.transfers import inventories, routing
from claimlake.plans.transfers.copying import transfer_files
from claimlake.sources.inputs import TRANSFER_ATTEMPTS
from claimlake.sources.remote import Client, https_get
from claimlake.sources.tables import TableSpec
from claimlake.streaming.microbatch import MicroBatch
from claimlake.streaming.workers import Worker

LOCAL_ATTEMPTS = TableSpec("transfers/own_attempts")

# Each domain's download task topic, and the mapping from task columns to attempt columns.
_PENDING_TASK_SOURCES = {
    "estimate": (
        estimate_downloads.DOWNLOAD_TASKS,
        {"attachment_url": "url", "assignment_id": "owner_id"},
    ),
    "platform": (
        platform_media.DOWNLOAD_TASKS,
        {"download_url": "url", "project_id": "owner_id"},
    ),
}


def to_attempts(outcomes: DataFrame, worker_id: str) -> DataFrame:
    """Convert ``transfer_files`` outcomes to the ``transfer_attempts`` input schema."""
    attempt_key = (
        "source_domain",
        "media_id",
        "trace_id",
        "retry_count",
        "requested_at",
    )
    columns = {
        "attempt_id": F.xxhash64(*attempt_key),
        "finished_at": F.col("requested_at"),
        "worker_id": F.lit(worker_id),
        "downloaded": F.col("outcome") == "stored",
        "byte_count": F.col("stored_bytes"),
        "error_message": F.col("reason"),
    }
    return conform_to_schema(
        outcomes.withColumns(columns), StructType.fromDDL(TRANSFER_ATTEMPTS.schema)
    )


def build_download_workers(
    domain: str, client: Client = https_get
) -> tuple[Worker, Worker, Worker]:
    """Build the download workers for a domain's new, retried and replayed tasks."""
    topic, column_mapping = _PENDING_TASK_SOURCES[domain]

    def download(tasks: DataFrame, batch: MicroBatch) -> None:
        literal_columns = {
            "source_domain": F.lit(domain),
            "requested_at": F.lit(batch.now),
        }
        prepared_tasks = tasks.withColumnsRenamed(column_mapping).withColumns(
            literal_columns
        )
        outcomes = transfer_files(prepared_tasks, batch, client)
        batch.emit(LOCAL_ATTEMPTS, to_attempts(outcomes, batch.id.writer))

    return (
        topic.consumer(f"{domain}-downloader", download),
        topic.consumer(f"{domain}-retry-downloader", download, scheduler.RELEASED),
        topic.consumer(
            f"{domain}-replay-downloader", download, dead_letters.REPLAYED_TASKS
        ),
    )


LOCAL_RESULT_WORKERS = tuple(
    replace(worker, name=f"own-{worker.name}", source=LOCAL_ATTEMPTS)
    for worker in (
        routing.ESTIMATE_ROUTER,
        inventories.INVENTORY_WRITER,
        inventories.FAILURE_WRITER,
        routing.PLATFORM_ROUTER,
        inventories.ATTACHMENT_WRITER,
    )
)
