"""Reports on the transfer attempt history of files and traces."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlake.functions.error_classes import PERMANENT
from claimlake.functions.expressions import (
    first_match,
    is_true,
    alias_columns,
    coalesce_zero,
    build_struct,
)
from claimlake.functions.json_text import may_contain_keywords
from claimlake.functions.retries import (
    MAX_RETRIES,
    route_failure,
    normalize_retry_count,
    retry_due_at,
)
from claimlake.functions.text import clean, coalesce_text, trim_whitespace
from claimlake.functions.times import seconds_between, utc_date
from claimlake.operators.frames import split_rejected
from claimlake.operators.ordered import with_preceding_aggregates
from claimlake.plans.estimates.downloads import check_attachments
from claimlake.plans.estimates.ingest import read_arrivals, read_tasks
from claimlake.plans.logs.records import parse_log_records
from claimlake.plans.transfers.attempts import is_stored
from claimlake.sources.inputs import (
    DEAD_LETTER_TOPICS,
    FAILURE_MESSAGES,
    LOG_LINES,
    RETRY_TOPICS,
    TRANSFER_ATTEMPTS,
)

PERCENTILES = {"p50_ms": 0.50, "p95_ms": 0.95, "p99_ms": 0.99}
# The relative rank error of an approximate percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2000


def attempt_chains(attempts: DataFrame) -> DataFrame:
    """Return one row per retry chain: a file's attempts up to a success or terminal failure."""
    order_by = TRANSFER_ATTEMPTS.order
    retry_count = normalize_retry_count("retry_count")
    route = route_failure("error_category", retry_count)
    state = F.when(F.col("downloaded"), "downloaded").otherwise(route)
    attempt_states = attempts.select(
        clean("media_id").alias("media_id"),
        *order_by,
        state.alias("state"),
        F.when(state == "retry", retry_due_at("finished_at", retry_count)).alias(
            "next_due_at"
        ),
    )
    with_history = with_preceding_aggregates(
        TRANSFER_ATTEMPTS.once(attempt_states.filter(F.col("media_id").isNotNull())),
        ["media_id"],
        order_by,
        sums={"ended_chains": (~F.col("state").isin("held", "retry")).cast("int")},
        maxima={"previous": F.struct(*order_by, "next_due_at")},
    )
    chain_no = (F.col("ended_chains") + 1).cast("int").alias("chain_no")
    return with_history.groupBy("media_id", chain_no).agg(
        F.max_by("state", F.struct(*order_by)).alias("final_state"),
        F.count("*").alias("attempt_count"),
        F.min("finished_at").alias("started_at"),
        F.max("finished_at").alias("ended_at"),
        F.count_if(F.col("finished_at") < F.col("previous.next_due_at")).alias(
            "early_retries"
        ),
    )


def retry_chain_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each retry chain's final state and how many retries ran before they were due."""
    return attempt_chains(TRANSFER_ATTEMPTS.read(spark, data_dir))


def reconcile(planned: DataFrame, attempts: DataFrame) -> DataFrame:
    """Count each assignment's planned files by transfer state."""
    join_keys = ["trace_id", "attachment_url"]
    is_terminal = (
        F.col("downloaded")
        | (F.col("error_category") == PERMANENT)
        | (F.col("retry_count") >= MAX_RETRIES)
    )
    attempt_size = build_struct(
        *TRANSFER_ATTEMPTS.order, bytes=F.greatest("byte_count", F.lit(0))
    )
    normalized_keys = alias_columns(
        {
            "trace_id": trim_whitespace("trace_id"),
            "attachment_url": trim_whitespace("url"),
        }
    )
    attempted_files = attempts.groupBy(*normalized_keys).agg(
        F.max(F.when(is_stored(), attempt_size))["bytes"].alias("bytes"),
        F.bool_or(is_true(is_terminal)).alias("gave_up"),
    )
    state = first_match(
        (F.col("bytes").isNotNull(), "stored"),
        (F.col("gave_up"), "failed"),
        (~F.col("gave_up"), "unfinished"),
        default="untried",
    )
    files = (
        planned.select("assignment_id", *join_keys)
        .distinct()
        .join(attempted_files, join_keys, "left")
    )
    return files.groupBy("assignment_id").agg(
        F.count("*").alias("planned"),
        *(
            F.count_if(state == name).alias(name)
            for name in ("stored", "failed", "unfinished", "untried")
        ),
        coalesce_zero(F.sum("bytes")).alias("stored_bytes"),
    )


def attachment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile planned estimate downloads with the files stored in the lake, per assignment."""
    planned, _ = split_rejected(check_attachments(read_tasks(spark, data_dir)))
    return reconcile(planned, TRANSFER_ATTEMPTS.read(spark, data_dir))


def approx_transfer_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail download latency per day and domain using mergeable sketches."""
    timed_attempts = TRANSFER_ATTEMPTS.read(spark, data_dir).filter(
        F.col("duration_ms") >= 0
    )
    group_keys = {
        "attempt_date": utc_date("finished_at"),
        "source_domain": coalesce_text(F.lower("source_domain"), "unknown"),
    }
    attempts = timed_attempts.select(
        "attempt_id", "duration_ms", *alias_columns(group_keys)
    ).distinct()
    percentiles = F.percentile_approx(
        "duration_ms", list(PERCENTILES.values()), PERCENTILE_ACCURACY
    )
    return attempts.groupBy(*group_keys).agg(
        F.count("*").alias("attempt_count"),
        F.max("duration_ms").alias("max_ms"),
        *(percentiles[index].alias(name) for index, name in enumerate(PERCENTILES)),
    )


def _transfers_per_trace(attempts: DataFrame) -> DataFrame:
    outcomes = attempts.select(
        "attempt_id",
        trim_whitespace("trace_id").alias("trace_id"),
        F.when(is_stored(), clean("media_id")).alias("stored_file"),
        F.when(is_stored(), F.col("finished_at")).alias("stored_at"),
    )
    return (
        outcomes.distinct()
        .groupBy("trace_id")
        .agg(
            F.count("*").alias("attempts"),
            F.count_distinct("stored_file").alias("files_stored"),
            F.max("stored_at").alias("last_stored_at"),
        )
    )


def _failures_per_trace(messages: DataFrame) -> DataFrame:
    return messages.groupBy(trim_whitespace("msg_key").alias("trace_id")).agg(
        F.count_if(F.col("topic").isin(*RETRY_TOPICS)).alias("retries"),
        F.count_if(F.col("topic").isin(*DEAD_LETTER_TOPICS)).alias("dead_letters"),
    )


def _logs_per_trace(lines: DataFrame) -> DataFrame:
    lines = lines.filter(may_contain_keywords("line_text", ["trace_id"]))
    records = parse_log_records(lines, {"trace_id": "trace_id", "level": "level"})
    traced_records = records.filter(F.col("trace_id").isNotNull()).distinct()
    return traced_records.groupBy(trim_whitespace("trace_id").alias("trace_id")).agg(
        F.count("*").alias("log_records"),
        F.count_if(F.col("level").isin("ERROR", "CRITICAL")).alias("error_records"),
    )


def trace_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each estimate trace across events, downloads, retries, dead letters and logs.

    Every source is aggregated to one row per trace before the joins. Deduplication always keeps
    a trace's first event, so that event can be found without deduplicating.
    """
    events = read_arrivals(spark, data_dir)
    timeline = (
        events.groupBy("trace_id")
        .agg(F.min("enqueued_at").alias("first_enqueued_at"))
        .join(
            _transfers_per_trace(TRANSFER_ATTEMPTS.read(spark, data_dir)),
            "trace_id",
            "left",
        )
        .join(
            _failures_per_trace(FAILURE_MESSAGES.scan(spark, data_dir)),
            "trace_id",
            "left",
        )
        .join(_logs_per_trace(LOG_LINES.read(spark, data_dir)), "trace_id", "left")
    )
    return timeline.fillna(0).select(
        "trace_id",
        "first_enqueued_at",
        "attempts",
        "files_stored",
        "last_stored_at",
        seconds_between("first_enqueued_at", "last_stored_at").alias(
            "seconds_to_stored"
        ),
        "retries",
        "dead_letters",
        "log_records",
        "error_records",
    )
