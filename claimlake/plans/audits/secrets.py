"""Redact stored URLs and error messages so they are safe to log and share."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlake.functions.redaction import (
    redact_text,
    redact_url,
    count_secret_parameters,
)
from claimlake.functions.text import ERROR_TEXT_LIMIT, shortened
from claimlake.sources.inputs import TRANSFER_ATTEMPTS


def url_redaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Redact signatures and tokens in each attempt's URL, leaving the rest readable.

    A signed URL acts as a credential until it expires, so only the redacted form may be shared.
    """
    attempts = (
        TRANSFER_ATTEMPTS.read(spark, data_dir).select("attempt_id", "url").distinct()
    )
    return attempts.select(
        "attempt_id",
        redact_url("url").alias("safe_url"),
        count_secret_parameters("url").alias("redacted_count"),
    )


def error_text_redaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Redact secrets from each attempt's error message, then truncate it.

    Client errors quote the failed request, including its tokens. Truncating first could leave a
    partial secret that no redaction pattern would match.
    """
    error_text = F.coalesce("error_message", "upload_error").alias("text")
    errors = (
        TRANSFER_ATTEMPTS.read(spark, data_dir)
        .select("attempt_id", error_text)
        .dropna()
        .distinct()
    )
    return errors.withColumn("text", redact_text("text")).select(
        "attempt_id",
        shortened("text").alias("safe_text"),
        (F.length("text") > ERROR_TEXT_LIMIT).alias("truncated"),
    )
