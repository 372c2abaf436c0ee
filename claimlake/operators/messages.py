"""Serialize and deserialize rows as keyed JSON messages."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlake.functions.expressions import column
from claimlake.functions.headers import build_headers
from claimlake.functions.json_text import to_json


def build_envelopes(
    df: DataFrame,
    topic: Column | str,
    key: Column | str,
    body: Column | str,
    headers: Column | None = None,
) -> DataFrame:
    """Build outgoing messages from a serialized body. A string ``topic`` is a literal."""
    return df.select(
        F.lit(topic).alias("topic"),
        column(key).cast("string").alias("msg_key"),
        column(body).alias("body"),
        (build_headers() if headers is None else headers).alias("headers"),
    )


def to_messages(
    df: DataFrame,
    topic: Column | str,
    key: Column | str,
    payload: Column | None = None,
    headers: Column | None = None,
) -> DataFrame:
    """Build outgoing messages with ``payload`` (by default the whole row) as the JSON body."""
    payload = F.struct(*df.columns) if payload is None else payload
    return build_envelopes(df, topic, key, to_json(payload), headers)


def from_messages(messages_df: DataFrame, ddl: str) -> DataFrame:
    """Deserialize message bodies written by ``to_messages`` into the columns in ``ddl``."""
    return messages_df.select(F.inline(F.array(F.from_json("body", ddl))))


def to_received_messages(messages_df: DataFrame, now: datetime) -> DataFrame:
    """Simulate broker delivery of stored messages, hashing content for partition and offset."""
    content_columns = ("msg_key", "body", "headers")
    return messages_df.withColumns(
        {
            "partition_id": F.xxhash64(F.lit("partition"), *content_columns),
            "msg_offset": F.xxhash64(F.lit("offset"), *content_columns),
            "enqueued_at": F.lit(now),
        }
    )
