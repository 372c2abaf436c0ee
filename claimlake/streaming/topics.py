"""Topics: queues of keyed JSON messages that workers exchange through lake tables."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlake.functions.conditions import ConfigError
from claimlake.operators.messages import to_messages, from_messages
from claimlake.site import Site
from claimlake.sources.tables import TableSpec
from claimlake.streaming.microbatch import MicroBatch
from claimlake.streaming.workers import Handler, Worker


@dataclass(frozen=True)
class Topic:
    """An append-only table of messages whose bodies share a schema.

    Attributes:
        key: The body field used as the message key.
        schema: The body schema, as a DDL string.
    """

    name: str
    key: str
    schema: str

    @property
    def table(self) -> TableSpec:
        return TableSpec(f"topics/{self.name}")

    def publish(self, batch: MicroBatch, df: DataFrame) -> None:
        batch.emit(self.table, to_messages(df, self.name, self.key))

    def read(self, site: Site) -> DataFrame:
        """Read and deserialize all messages published to this topic."""
        return self._rows(site.table(self.table).read())

    def consumer(
        self, name: str, handler: Handler, outbox: TableSpec | None = None
    ) -> Worker:
        """Create a worker that processes each deserialized message once.

        If ``outbox`` is given, it reads the messages queued there for redelivery to this topic.
        """
        return Worker(name, outbox or self.table, handler, prepare=self._rows)

    def _rows(self, messages_df: DataFrame) -> DataFrame:
        return from_messages(
            messages_df.filter(F.col("topic") == self.name), self.schema
        )


def relay(outbox: TableSpec) -> Worker:
    """Create a worker that publishes an outbox table to the broker with at-least-once delivery."""

    def publish_messages(messages_df: DataFrame, batch: MicroBatch) -> None:
        broker = batch.site.settings.broker
        if broker is None:
            raise ConfigError(f"Relaying {outbox.name} needs a broker in the settings.")
        broker.publish(messages_df)

    return Worker(f"relay-{outbox.name.replace('/', '-')}", outbox, publish_messages)
