"""Helpers for running streaming queries, with idempotent sinks that make micro-batch replays safe."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from dwellflow.functions.times import ntz_to_instant
from dwellflow.operators.sizing import spread
from dwellflow.sources.live_tables import LiveTable
from dwellflow.sources.schemas import MESSAGE_KEY, MESSAGE_TABLE
from dwellflow.sources.topics import Topics, open_topics
from dwellflow.sources.warehouse import Warehouse

Sink = Callable[[DataFrame, str], object]


@dataclass(frozen=True)
class StreamSettings:
    """Configuration for a streaming job. By default, the job processes all available data and then returns.

    Attributes:
        checkpoint_dir: checkpoint location for progress and state; defaults to a path under the output directory.
        interval: processing-time trigger interval, for example ``"1 second"``. If set, the job keeps running.
        batch_limit: maximum number of files or Kafka messages per micro-batch; the rest go to later batches.
        brokers: Kafka brokers to read messages from instead of the data directory.
        topics: topics to read; defaults to all topics in the data directory, or sales and listings on Kafka.
        max_delay: watermark delay, for example ``"4 days"``. Streams with event-time state then evict older state
            and ignore rows that arrive too late. By default, no rows are dropped and no state is evicted.
        kafka_options: options for the Kafka connector, such as ``startingOffsets`` or ``kafka.linger.ms``.
    """

    checkpoint_dir: str | None = None
    interval: str | None = None
    batch_limit: int | None = None
    brokers: str | None = None
    topics: Sequence[str] | None = None
    max_delay: str | None = None
    kafka_options: Mapping[str, str] | None = None

    def open_topics(self, warehouse: Warehouse, from_start: bool = False) -> Topics:
        """Open the configured topics. A new stream skips existing Kafka messages unless `from_start` is set."""
        offset_options = {"startingOffsets": "earliest"} if from_start else {}
        return open_topics(
            warehouse, self.brokers, offset_options | dict(self.kafka_options or {})
        )

    def messages(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Return the configured message stream.

        A backlog stored in few files is repartitioned across cores for parsing. Long-running streams skip this
        step, as it would only add a shuffle and many small files to their small batches.
        """
        source = Warehouse(spark, data_dir)
        messages = self.open_topics(source).subscribe(self.topics, self.batch_limit)
        if self.brokers or self.interval:
            return messages
        return spread(
            messages, *MESSAGE_KEY, like=source.read(MESSAGE_TABLE, missing_ok=True)
        )

    def timed(
        self, df: DataFrame, ntz_col: str, event_time_col: str = "instant"
    ) -> DataFrame:
        """Add `event_time_col` from the TIMESTAMP_NTZ column `ntz_col`, with a watermark if `max_delay` is set."""
        with_event_time = df.withColumn(event_time_col, ntz_to_instant(ntz_col))
        return (
            with_event_time.withWatermark(event_time_col, self.max_delay)
            if self.max_delay
            else with_event_time
        )


AVAILABLE_NOW = StreamSettings()


def start_stream(
    df: DataFrame,
    name: str,
    target: Warehouse,
    settings: StreamSettings,
    sink: Sink,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that passes each micro-batch to `sink`, with a batch label that is stable across replays."""

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        query_id = batch.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        sink(batch, f"{query_id}-{batch_id}")

    trigger = (
        {"processingTime": settings.interval}
        if settings.interval
        else {"availableNow": True}
    )
    return (
        df.writeStream.outputMode(output_mode)
        .option(
            "checkpointLocation",
            settings.checkpoint_dir or target.path("checkpoints", name),
        )
        .trigger(**trigger)
        .foreachBatch(process_batch)
        .start()
    )


def await_streams(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others."""
    try:
        running = queries
        while running:
            running = [query for query in running if not query.awaitTermination(1)]
    finally:
        for query in queries:
            query.stop()


def run_stream(
    df: DataFrame,
    name: str,
    target: Warehouse,
    settings: StreamSettings,
    sink: Sink,
    output_mode: str = "append",
) -> None:
    """Start a streaming query and wait for it to terminate."""
    await_streams(start_stream(df, name, target, settings, sink, output_mode))


def run_upsert_stream(
    aggregated: DataFrame, name: str, output_dir: str | None, settings: StreamSettings
) -> DataFrame:
    """Upsert a streaming aggregation into the live table `name` and return the table when the query terminates."""
    target = Warehouse.for_output(aggregated.sparkSession, output_dir)
    table = LiveTable(
        target,
        name,
        ", ".join(f"{column} {dtype}" for column, dtype in aggregated.dtypes),
    )
    run_stream(
        aggregated,
        name,
        target,
        settings,
        _stateful_sink(target, name, table.upsert),
        "update",
    )
    return table.read()


def run_append_stream(
    df: DataFrame, name: str, output_dir: str | None, settings: StreamSettings
) -> DataFrame:
    """Append a stream's rows to the table `name` exactly once and return the table when the query terminates."""
    target = Warehouse.for_output(df.sparkSession, output_dir)
    sink = _stateful_sink(
        target, name, lambda batch, batch_label: target.append(name, batch, batch_label)
    )
    run_stream(df, name, target, settings, sink)
    return target.read(name, df.schema, missing_ok=True)


def _stateful_sink(target: Warehouse, table: str, sink: Sink) -> Sink:
    def write_batch(batch: DataFrame, batch_label: str) -> None:
        if target.holds(table, batch_label):
            # The batch is already written, but it must still be evaluated to update the state store.
            batch.write.format("noop").mode("append").save()
        else:
            sink(batch, batch_label)

    return write_batch
