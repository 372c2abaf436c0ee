"""Failed API lookups: sending their tasks up the retry ladder, and reports on how that goes."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from claimlake.functions.error_classes import (
    PERMANENT,
    TRANSIENT,
    classify_api_status,
    describe_api_status,
)
from claimlake.functions.expressions import first_match, alias_columns, build_struct
from claimlake.functions.retries import (
    MAX_RETRIES,
    route_failure,
    normalize_retry_count,
    retry_due_at,
)
from claimlake.functions.times import utc_date
from claimlake.operators.frames import checkpoint, union_by_name
from claimlake.operators.joins import asof_join_forward, lookup
from claimlake.plans.platform import enrichment, kinds
from claimlake.plans.platform.api import HTTP_OK, filter_successful_responses
from claimlake.plans.platform.enrichment import enrich_batch
from claimlake.plans.platform.events import ENRICHMENT_TASKS, read_tasks
from claimlake.plans.recovery import scheduler
from claimlake.plans.recovery.dead_letters import REPLAYED_TASKS
from claimlake.plans.recovery.letters import dead_letters, build_retry_messages
from claimlake.settings import DEFAULTS, Settings
from claimlake.site import Site
from claimlake.sources.inputs import (
    FETCH_ORDER,
    POSITION,
    PROJECT_DOCUMENTS,
    PROJECT_LISTINGS,
    TASK_DOCUMENTS,
)
from claimlake.sources.tables import TableSpec
from claimlake.streaming.microbatch import MicroBatch, create_one_time_batch
from claimlake.streaming.workers import Worker

RETRY_OUTCOMES = TableSpec("platform/enrichment_retry_outcomes")
RETRIES = TableSpec("platform/enrichment_retries")
DEAD_LETTERS = TableSpec("platform/enrichment_dead_letters")

_REQUEST_KEY = ("resource", "requested_id")


def _route_failures(outcomes: DataFrame, batch: MicroBatch) -> None:
    retries = normalize_retry_count("retry_count")
    category = F.col("error_category")
    now = F.lit(batch.now)
    failures = outcomes.filter(F.col("outcome") == "failed")
    retried = route_failure(category, retries) == "retry"
    task = F.struct(*StructType.fromDDL(ENRICHMENT_TASKS.schema).names)
    later = build_retry_messages(
        failures.filter(retried),
        "platform",
        task=task.withField("retry_count", retries + 1),
        due_at=retry_due_at(now, retries),
        category=category,
        target="enrichment-pending",
        worker_type="enrichment_worker",
    )
    given_up = dead_letters(
        failures.filter(~retried),
        "platform",
        task=task,
        error=F.col("error"),
        category=category,
        retries=retries,
        failed_at=now,
    )
    batch.emit(RETRIES, later)
    batch.emit(DEAD_LETTERS, given_up)


# One worker routes the enricher's failures, and two enrich the tasks that come back.
RETRY_WORKERS = (
    Worker("platform-enrichment-router", enrichment.OUTCOMES, _route_failures),
    ENRICHMENT_TASKS.consumer(
        "platform-retry-enricher", enrich_batch, scheduler.RELEASED
    ),
    ENRICHMENT_TASKS.consumer("platform-replay-enricher", enrich_batch, REPLAYED_TASKS),
)


def to_request_log(responses: DataFrame, resource: Column | str, key: str) -> DataFrame:
    """The requests behind a table of responses, in a shape that all resources share."""
    return responses.select(
        F.lit(resource).alias("resource"),
        F.col(key).alias("requested_id"),
        *FETCH_ORDER,
        "http_status",
    )


def simulate_retries(tasks: DataFrame, requests: DataFrame) -> DataFrame:
    """Follow each task up the retry ladder to its last try.

    A try is answered by its id's first response at or after it is due. What follows a failed
    response depends only on that response and the rung, not on the task. So all first tries and
    all possible later tries are answered in one as-of join, and the ladder is then linked from
    its top rung down over the failed responses alone.
    """
    asks_project = F.col("event_type").isin(*kinds.PROJECT_KINDS)
    first_tries = tasks.select(
        F.when(asks_project, "project").otherwise("task").alias("resource"),
        F.when(asks_project, F.col("project_id"))
        .otherwise(F.col("task_assignment_id"))
        .alias("requested_id"),
        *alias_columns(
            {
                "rung": F.lit(0),
                "due_at": "enqueued_at",
                "task": F.struct(*tasks.columns),
            }
        ),
    )
    retryable = requests.filter(
        (F.col("http_status") != HTTP_OK)
        & (classify_api_status("http_status") != PERMANENT)
    )
    rungs = F.explode(F.sequence(F.lit(1), F.lit(MAX_RETRIES)))
    later_tries = retryable.withColumn("rung", rungs).select(
        *_REQUEST_KEY,
        "rung",
        retry_due_at("fetched_at", F.col("rung") - 1).alias("due_at"),
        F.col("fetch_id").alias("after_fetch"),
    )
    tries = union_by_name([first_tries, later_tries])
    answered = asof_join_forward(
        tries, requests, _REQUEST_KEY, "due_at", FETCH_ORDER, "answer"
    )
    last_try = build_struct("rung", "due_at", "answer")
    answered = checkpoint(
        answered.select(
            "resource", "rung", "after_fetch", "task", last_try.alias("last")
        )
    )

    ladder = answered.filter(F.col("rung") == MAX_RETRIES)
    for rung in reversed(range(MAX_RETRIES)):
        endings = ladder.select(
            "resource", "after_fetch", F.col("last").alias("ending")
        )
        key = {"resource": "resource", "after_fetch": "last.answer.fetch_id"}
        linked = lookup(answered.filter(F.col("rung") == rung), endings, key)
        ladder = linked.withColumn("last", F.coalesce("ending", "last")).drop("ending")

    ended = ladder.select(
        "task", F.col("last.rung").alias("retry_count"), "last.due_at", "last.answer.*"
    )
    outcome = first_match(
        (F.col("http_status").isNull(), "waiting"),
        (F.col("http_status") == HTTP_OK, "succeeded"),
        default=route_failure(classify_api_status("http_status"), "retry_count"),
    )
    return ended.withColumn("outcome", outcome)


def platform_enrichment_retries(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Replay each project and task enrichment against the recorded responses until it ends.

    One row per event with its last try: succeeded, given up, or still waiting for a response. This
    shows how much the retry ladder recovers. Tasks that are given up become dead letters.
    """
    site = Site(spark, data_dir, settings)
    projects = to_request_log(site.read(PROJECT_DOCUMENTS), "project", "project_id")
    requests = projects.union(
        to_request_log(site.read(TASK_DOCUMENTS), "task", "assignment_id")
    )
    ended = simulate_retries(
        read_tasks(site, *kinds.PROJECT_KINDS, *kinds.TASK_KINDS), requests
    )
    with create_one_time_batch(site, "platform-enrichment-retries") as batch:
        ended = batch.cache(ended)
        event = [f"task.{name}" for name in (*POSITION, "trace_id")]
        batch.emit(
            RETRY_OUTCOMES,
            ended.select(
                *event, "outcome", "retry_count", "due_at", "fetch_id", "http_status"
            ),
        )
        letters = dead_letters(
            ended.filter(F.col("outcome").startswith("dlq_")),
            "platform",
            task=F.col("task"),
            error=F.concat(
                describe_api_status("http_status"), F.lit(": HTTP "), "http_status"
            ),
            category=classify_api_status("http_status"),
            retries=F.col("retry_count"),
            failed_at=F.col("fetched_at"),
        )
        batch.emit(DEAD_LETTERS, letters)
    return site.table(RETRY_OUTCOMES).read()


def api_error_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failed API requests per resource, day and status, and how many later recovered.

    A failure has recovered if the same id was fetched successfully afterwards, so the rest is data
    that the tables still lack.
    """
    listing = F.concat(F.lit("listing_"), "listing_kind")
    requests = union_by_name(
        [
            to_request_log(
                PROJECT_DOCUMENTS.read(spark, data_dir), "project", "project_id"
            ),
            to_request_log(
                TASK_DOCUMENTS.read(spark, data_dir), "task", "assignment_id"
            ),
            to_request_log(
                PROJECT_LISTINGS.scan(spark, data_dir), listing, "project_id"
            ),
        ]
    )
    position = F.struct(*FETCH_ORDER)
    last_good = (
        filter_successful_responses(requests)
        .groupBy(*_REQUEST_KEY)
        .agg(F.max(position).alias("last_good"))
    )
    failures = lookup(
        requests.filter(F.col("http_status") != HTTP_OK), last_good, _REQUEST_KEY
    )
    fetch_date = utc_date("fetched_at").alias("fetch_date")
    counts = failures.groupBy("resource", fetch_date, "http_status").agg(
        F.count("*").alias("failures"),
        F.count_distinct("requested_id").alias("distinct_ids"),
        F.count_if(F.col("last_good") > position).alias("recovered"),
    )
    return counts.select(
        "resource",
        "fetch_date",
        "http_status",
        describe_api_status("http_status").alias("label"),
        classify_api_status("http_status").alias("category"),
        (classify_api_status("http_status") == TRANSIENT).alias("retryable"),
        "failures",
        "distinct_ids",
        "recovered",
    )
