"""Raw input sources with explicit schemas, for batch and streaming reads."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from claimlake.operators.keyed import deduplicate_by_key
from claimlake.sources.files import list_file_sizes

POSITION = ("partition_id", "msg_offset")
ARRIVAL_ORDER = ("enqueued_at", *POSITION)
FETCH_ORDER = ("fetched_at", "fetch_id")

DOMAINS = ("estimate", "platform")
RETRY_TOPICS = tuple(f"{domain}-retry" for domain in DOMAINS)
DEAD_LETTER_TOPICS = tuple(f"{domain}-dlq" for domain in DOMAINS)

_ROW_GROUP_BYTES = 128 * 2**20
_MIN_TASK_BYTES = 128 * 2**10


@dataclass(frozen=True)
class Source:
    """An input stored in the data directory as ``<name>.parquet``, either a file or a directory.

    Attributes:
        schema: The schema as a DDL string. It is never inferred from the files.
        identity: Key columns that identify a record. Rows with the same key are duplicates.
        order: Columns that sort the records by arrival order.
        raw_text: Whether the rows hold text that is much slower to parse than to read.
        topics: The broker topics that carry this input, if it is a message log.
    """

    name: str
    schema: str
    identity: tuple[str, ...]
    order: tuple[str, ...]
    raw_text: bool = False
    topics: tuple[str, ...] = ()

    def path(self, data_dir: str) -> str:
        return f"{data_dir}/{self.name}.parquet"

    def scan(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the files without repartitioning, for queries that do no parsing."""
        return spark.read.schema(self.schema).parquet(self.path(data_dir))

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        return self._spread(self.scan(spark, data_dir), data_dir)

    def stream(self, spark: SparkSession, data_dir: str, **options: int) -> DataFrame:
        reader = spark.readStream.schema(self.schema).options(**options)
        # The streaming file source only accepts a single file if its path is a glob pattern.
        return self._spread(
            reader.parquet(f"{data_dir}/{{{self.name}}}.parquet"), data_dir
        )

    def once(self, df: DataFrame) -> DataFrame:
        """Deduplicate redelivered records by the ``identity`` columns."""
        return deduplicate_by_key(df, self.identity)

    def _spread(self, df: DataFrame, data_dir: str) -> DataFrame:
        return repartition_small_files(df, self.path(data_dir)) if self.raw_text else df


def repartition_small_files(df: DataFrame, path: str) -> DataFrame:
    """Repartition raw text that comes from too few small files to use all cores.

    A small file is usually a single row group, which Spark cannot split. Large inputs are unchanged.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    file_sizes = list_file_sizes(df.sparkSession, path, cores // 2)
    if not file_sizes or sum(file_sizes) > cores // 2 * _ROW_GROUP_BYTES:
        return df
    num_partitions = min(cores, sum(file_sizes) // _MIN_TASK_BYTES)
    if num_partitions <= 2 * len(file_sizes):
        return df
    # Streams use all cores because later micro-batches may be much larger than the current input.
    return df.repartition(cores if df.isStreaming else num_partitions)


MESSAGE_LOG_SCHEMA = """
    msg_offset bigint, partition_id bigint, topic string, enqueued_at timestamp,
    msg_key string, body string, headers array<struct<name string, content string>>
"""

# Status events for estimate assignments, with links to their documents.
ESTIMATE_MESSAGES = Source(
    "estimate_messages",
    MESSAGE_LOG_SCHEMA,
    POSITION,
    ARRIVAL_ORDER,
    raw_text=True,
    topics=("estimate-events",),
)
# Claim project events. They carry only IDs; the details come from the platform API.
PLATFORM_MESSAGES = Source(
    "platform_messages",
    MESSAGE_LOG_SCHEMA,
    POSITION,
    ARRIVAL_ORDER,
    raw_text=True,
    topics=("platform-events",),
)
# Failed tasks from both domains that are awaiting a retry or have been dead-lettered.
FAILURE_MESSAGES = Source(
    "failure_messages",
    MESSAGE_LOG_SCHEMA,
    identity=("topic", *POSITION),
    order=ARRIVAL_ORDER,
    raw_text=True,
    topics=RETRY_TOPICS + DEAD_LETTER_TOPICS,
)

# Status changes for tasks assigned within projects.
TASK_EVENTS = Source(
    "task_events",
    """
    message_id bigint, enqueued_at timestamp, event_id string, event_type string,
    event_timestamp string, task_id string, assignment_id string, project_id string,
    task_name string, task_status string,
    task struct<created_at string, completed_at string, assigned_to_user_id bigint,
                assigned_by_user_id bigint>
    """,
    identity=("message_id",),
    order=("enqueued_at", "message_id"),
)

# One row per platform API request for a project.
PROJECT_DOCUMENTS = Source(
    "project_documents",
    """
    fetch_id bigint, project_id string, fetched_at timestamp, http_status int,
    company_name string,
    project struct<
        project_number string, mfn string, secondary_number string, status string,
        created_date string, date_of_loss string, type_of_loss string, cause_of_loss string,
        loss_description string, year_built string, square_footage string,
        customer struct<
            first_name string, last_name string,
            emails array<struct<email_address string, is_primary boolean>>,
            phones array<struct<phone_number string, phone_country_code string>>>,
        address struct<street1 string, city string, state_province string,
                       zip_postcode string, country string>>,
    team_members array<struct<user_name string, primary_contact string, mfn string>>
    """,
    identity=("fetch_id",),
    order=FETCH_ORDER,
)

# One row per request for a task assignment, with its template, link and form response.
TASK_DOCUMENTS = Source(
    "task_documents",
    """
    fetch_id bigint, assignment_id string, fetched_at timestamp, http_status int,
    task struct<
        task_id string, task_name string, project_id string, form_id string,
        form_response_id string, status string, assignee_id string, assignor_id string,
        assignor_email string, date_assigned string, date_completed string,
        stp_enabled string, mfn string>,
    custom_task struct<
        task_id string, comp_id string, name string, description string, form_id string,
        form_name string, enabled string, allow_resubmit string, modified_by string,
        modified_date string>,
    external_link struct<
        link_id string, link_code string, url string, notification_access_method string,
        country_id string, state_id string, first_name string, last_name string, email string,
        phone string, phone_country_code string>,
    form_groups array<struct<
        name string, group_id string,
        answers array<struct<
            question_text string, control_id string, answer_type string, text_answer string,
            number_answer double, option_answer string, media_ids array<bigint>>>>>
    """,
    identity=("fetch_id",),
    order=FETCH_ORDER,
)

# One row per request for a project's media files or video sessions.
PROJECT_LISTINGS = Source(
    "project_listings",
    """
    fetch_id bigint, project_id string, fetched_at timestamp, http_status int,
    listing_kind string, body string
    """,
    identity=("fetch_id",),
    order=FETCH_ORDER,
    raw_text=True,
)

# One row per attempt to copy an attachment into the lake.
TRANSFER_ATTEMPTS = Source(
    "transfer_attempts",
    """
    attempt_id bigint, finished_at timestamp, source_domain string, media_id string,
    trace_id string, owner_id string, status_subtype string, url string, blob_path string,
    file_name string, file_type string, retry_count int, worker_id string, duration_ms bigint,
    downloaded boolean, http_status int, content_type string, byte_count bigint,
    error_category string, error_message string, upload_error string
    """,
    identity=("attempt_id",),
    order=("finished_at", "attempt_id"),
)

# Samples of worker counters, gauges and histogram buckets.
METRIC_SAMPLES = Source(
    "metric_samples",
    "instance_id string, metric_name string, labels string, sampled_at timestamp, reading double",
    identity=("instance_id", "metric_name", "labels", "sampled_at"),
    order=("sampled_at",),
)

# Raw metric scrapes in the Prometheus text exposition format.
METRIC_SCRAPES = Source(
    "metric_scrapes",
    "scrape_id bigint, instance_id string, scraped_at timestamp, exposition string",
    identity=("scrape_id",),
    order=("scraped_at", "scrape_id"),
    raw_text=True,
)

# Numbered lines from the workers' JSON log files.
LOG_LINES = Source(
    "log_lines",
    "file_path string, line_no bigint, line_text string",
    identity=("file_path", "line_no"),
    order=("line_no",),
    raw_text=True,
)

# Snapshots of each event hub partition's sequence number range and consumer group checkpoints.
PARTITION_SNAPSHOTS = Source(
    "partition_snapshots",
    """
    hub string, partition_id bigint, taken_at timestamp, begin_seq bigint, end_seq bigint,
    is_empty boolean, last_enqueued_at timestamp,
    checkpoints array<struct<consumer_group string, sequence_number bigint>>
    """,
    identity=("hub", "partition_id", "taken_at"),
    order=("taken_at",),
)

SOURCES = (
    ESTIMATE_MESSAGES,
    PLATFORM_MESSAGES,
    FAILURE_MESSAGES,
    TASK_EVENTS,
    PROJECT_DOCUMENTS,
    TASK_DOCUMENTS,
    PROJECT_LISTINGS,
    TRANSFER_ATTEMPTS,
    METRIC_SAMPLES,
    METRIC_SCRAPES,
    LOG_LINES,
    PARTITION_SNAPSHOTS,
)
