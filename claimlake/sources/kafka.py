"""Adapters between Spark's Kafka connector and the message schema that the jobs use.

Event Hubs also supports the Kafka protocol. The connector JAR must be on the cluster; the
adapters themselves are plain projections and work on both batch and streaming DataFrames.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlake.functions.expressions import alias_columns


def from_kafka(records: DataFrame) -> DataFrame:
    """Convert Kafka source records, read with ``includeHeaders``, to the message log schema."""
    columns = {
        "msg_offset": "offset",
        "partition_id": F.col("partition").cast("bigint"),
        "topic": "topic",
        "enqueued_at": "timestamp",
        "msg_key": F.col("key").cast("string"),
        "body": F.col("value").cast("string"),
        "headers": F.col("headers").cast("array<struct<name:string,content:string>>"),
    }
    return records.select(*alias_columns(columns))


def to_kafka(messages: DataFrame) -> DataFrame:
    """Convert outgoing messages to the schema that the Kafka sink expects."""
    columns = {
        "topic": "topic",
        "key": F.col("msg_key").cast("binary"),
        "value": F.col("body").cast("binary"),
        "headers": F.col("headers").cast("array<struct<key:string,value:binary>>"),
    }
    return messages.select(*alias_columns(columns))


@dataclass(frozen=True)
class Broker:
    """A broker for publishing messages and for streaming message logs in place of files.

    Attributes:
        options: Connector options, such as ``kafka.bootstrap.servers``.
        format: The data source format. Any connector with the Kafka connector's schema works.
    """

    options: Mapping[str, str]
    format: str = "kafka"

    def subscribe(self, spark: SparkSession, topics: Sequence[str]) -> DataFrame:
        defaults = {
            "subscribe": ",".join(topics),
            "includeHeaders": "true",
            "startingOffsets": "earliest",
        }
        reader = spark.readStream.format(self.format).options(
            **{**defaults, **self.options}
        )
        return from_kafka(reader.load())

    def publish(self, messages: DataFrame) -> None:
        to_kafka(messages).write.format(self.format).options(**self.options).mode(
            "append"
        ).save()
