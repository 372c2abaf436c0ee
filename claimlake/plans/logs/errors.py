"""Classify logged exceptions by whether they are retryable."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlake.functions import error_classes as classes
from claimlake.functions.error_classes import PERMANENT, UNKNOWN, classify_by_markers
from claimlake.functions.json_text import may_contain_keywords
from claimlake.functions.text import as_integer
from claimlake.plans.logs.records import parse_log_records
from claimlake.sources.inputs import LOG_LINES

TABLE_WRITER_LOGGER = "storage.writer"
CONSUMER_LOGGER = "transport.consumer"
PRODUCER_LOGGER = "transport.producer"

_ERROR_FIELDS = {
    "logger": "logger",
    "error_name": "exception.type",
    "error_text": "exception.message",
    "http_status": "http_status",
}


def _read_error_logs(
    spark: SparkSession, data_dir: str, required_field: str, *loggers: str
) -> DataFrame:
    """Read distinct records with a non-null ``required_field``, optionally filtered by logger."""
    keyword_prefilter = may_contain_keywords("line_text", loggers or ["exception"])
    lines = LOG_LINES.read(spark, data_dir).filter(keyword_prefilter)
    records = parse_log_records(lines, _ERROR_FIELDS).dropna(subset=[required_field])
    return (
        records.filter(F.col("logger").isin(*loggers)) if loggers else records
    ).distinct()


def logged_error_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each logged exception by its text and, separately, by its HTTP status.

    Returns one row per record with an exception. All errors except permanent ones are retryable.
    The two classifications are kept in separate columns so that mismatches can be found.
    """
    exception_text = F.concat_ws("\n", "error_name", "error_text")
    errors = _read_error_logs(spark, data_dir, "error_name")
    text_class = classify_by_markers(exception_text, classes.EXCEPTION_MARKERS, UNKNOWN)
    return errors.withColumn("text_class", text_class).select(
        *LOG_LINES.identity,
        "text_class",
        (F.col("text_class") != PERMANENT).alias("retryable"),
        classify_by_markers("error_text", classes.CAUSE_MARKERS, None).alias(
            "error_type"
        ),
        classes.http_class(as_integer("http_status")).alias("status_class"),
    )


def write_error_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify logged table write failures; permanent markers take precedence over transient ones.

    For example, a schema error that also mentions a connection will still fail on every retry.
    """
    category = classify_by_markers("error_text", classes.TABLE_WRITE_MARKERS, UNKNOWN)
    return _read_error_logs(spark, data_dir, "error_text", TABLE_WRITER_LOGGER).select(
        *LOG_LINES.identity, category.alias("category")
    )


def broker_error_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify logged broker failures by exception name, falling back to the message text.

    ``decided_by`` shows which exception names are unmapped and rely on text heuristics.
    """
    consumer_class = classify_by_markers(
        "error_text", classes.CONSUMER_MARKERS, UNKNOWN
    )
    producer_class = classify_by_markers(
        "error_text", classes.PRODUCER_MARKERS, UNKNOWN
    )
    text_class = F.when(F.col("logger") == CONSUMER_LOGGER, consumer_class).otherwise(
        producer_class
    )
    errors = _read_error_logs(
        spark, data_dir, "error_name", CONSUMER_LOGGER, PRODUCER_LOGGER
    )
    return errors.withColumn(
        "by_name", classes.classify_broker_error("error_name")
    ).select(
        *LOG_LINES.identity,
        F.coalesce("by_name", text_class).alias("category"),
        F.when(F.col("by_name").isNull(), "text").otherwise("name").alias("decided_by"),
    )
