"""Message topics backed by Kafka or a warehouse table. Both return rows with the ``ad_messages`` schema."""

from collections.abc import Mapping, Sequence
from contextlib import suppress
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    lit,
    make_valid_utf8,
    spark_partition_id,
    struct,
)

from dwellflow.functions.times import instant_to_ntz, moment, utc_now
from dwellflow.operators.ids import partition_row_number
from dwellflow.operators.sizing import spread
from dwellflow.session import create_local_df
from dwellflow.sources.schemas import MESSAGE_KEY, MESSAGE_TABLE
from dwellflow.sources.warehouse import Warehouse

SALES_TOPIC = "dvf-property-ads"
LISTINGS_TOPIC = "property-ads"
END_OFFSETS_TABLE = "topic_ends"


def read_messages(warehouse: Warehouse) -> DataFrame:
    """Read all messages in a warehouse, partitioned across cores for parallel parsing."""
    return spread(warehouse.read(MESSAGE_TABLE), *MESSAGE_KEY)


@dataclass(frozen=True)
class FolderTopics:
    """Topics stored in the message table of a warehouse."""

    warehouse: Warehouse

    def subscribe(
        self, topics: Sequence[str] | None = None, batch_limit: int | None = None
    ) -> DataFrame:
        """Stream the given topics (default: all) from the beginning. `batch_limit` caps files per micro-batch."""
        messages = self.warehouse.stream(MESSAGE_TABLE, batch_limit)
        return messages.filter(col("topic").isin(*topics)) if topics else messages

    def publish(self, topic: str, messages: DataFrame, label: str) -> DataFrame:
        """Publish the ``payload`` of each row, at most once per label, and return the published rows.

        Each write task maps to one topic partition and continues from that partition's last offset.
        """
        envelope = {
            "topic": lit(topic),
            "partition_id": spark_partition_id(),
            "msg_offset": partition_row_number(self._next_offsets(topic)),
            "sent_at": moment(utc_now()),
        }
        return self.warehouse.append(
            MESSAGE_TABLE, messages.withColumns(envelope), label
        ).select(*messages.columns)

    def _next_offsets(self, topic: str) -> dict[int, int]:
        """Return each partition's next offset. End offsets are cached by log version to allow incremental reads."""
        log = self.warehouse.snapshot(MESSAGE_TABLE)
        schema = "topic string, partition_id int, msg_offset bigint"
        if not log.live_parts():
            return {}
        cached_part = self.warehouse.last_write(END_OFFSETS_TABLE)
        if changes := cached_part and log.changes_since(cached_part.label, schema):
            messages = changes.added.union(
                self.warehouse.spark.read.schema(schema).parquet(cached_part.path)
            )
        else:
            messages = log.rows(schema)
        end_offsets = (
            messages.groupBy("topic", "partition_id").max("msg_offset").collect()
        )
        with suppress(FileExistsError):
            self.warehouse.replace(
                END_OFFSETS_TABLE,
                create_local_df(self.warehouse.spark, end_offsets, schema).coalesce(1),
                log.version,
            )
        return {
            partition: last_offset + 1
            for name, partition, last_offset in end_offsets
            if name == topic
        }


@dataclass(frozen=True)
class KafkaTopics:
    """Topics on Kafka brokers. Requires Spark's Kafka connector, to which `options` are passed unchanged."""

    spark: SparkSession
    brokers: str
    options: Mapping[str, str] = field(default_factory=dict)

    def reader_options(
        self, topics: Sequence[str] | None, batch_limit: int | None
    ) -> dict[str, str]:
        """Return the connector options for a subscription that starts at the latest offsets."""
        options = {
            "kafka.bootstrap.servers": self.brokers,
            "subscribe": ",".join(topics or (SALES_TOPIC, LISTINGS_TOPIC)),
            "startingOffsets": "latest",
        }
        if batch_limit:
            options["maxOffsetsPerTrigger"] = str(batch_limit)
        return options | dict(self.options)

    def writer_options(self) -> dict[str, str]:
        """Return the connector options for a producer that waits for acks from all in-sync replicas."""
        client_options = {
            name: value
            for name, value in self.options.items()
            if name.startswith("kafka.")
        }
        return {
            "kafka.bootstrap.servers": self.brokers,
            "kafka.acks": "all",
        } | client_options

    def subscribe(
        self, topics: Sequence[str] | None = None, batch_limit: int | None = None
    ) -> DataFrame:
        """Stream the given topics (default: sales and listings). `batch_limit` caps messages per micro-batch."""
        records = (
            self.spark.readStream.format("kafka")
            .options(**self.reader_options(topics, batch_limit))
            .load()
        )
        return from_kafka_records(records)

    def publish(self, topic: str, messages: DataFrame, label: str) -> DataFrame:
        """Publish the ``payload`` of each row and return the rows.

        Delivery is at least once. The label is sent in a header so that consumers can detect duplicates.
        """
        to_kafka_records(topic, messages, label).write.format("kafka").options(
            **self.writer_options()
        ).save()
        return messages


Topics = FolderTopics | KafkaTopics


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka source records to the message schema."""
    return records.select(
        "topic",
        col("partition").alias("partition_id"),
        col("offset").alias("msg_offset"),
        instant_to_ntz("timestamp").alias("sent_at"),
        make_valid_utf8(col("value").cast("string")).alias("payload"),
    )


def to_kafka_records(topic: str, messages: DataFrame, label: str) -> DataFrame:
    """Convert messages to Kafka sink records."""
    header = struct(
        lit("delivery").alias("key"), lit(label).cast("binary").alias("value")
    )
    return messages.select(
        lit(topic).alias("topic"),
        col("payload").alias("value"),
        array(header).alias("headers"),
    )


def open_topics(
    warehouse: Warehouse, brokers: str | None, options: Mapping[str, str] | None = None
) -> Topics:
    """Return Kafka-backed topics if brokers are given, otherwise warehouse-backed topics."""
    return (
        KafkaTopics(warehouse.spark, brokers, options or {})
        if brokers
        else FolderTopics(warehouse)
    )
