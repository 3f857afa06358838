"""Base classes for streaming jobs: deployment config, output and state locations, and query lifecycle."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Mapping
from contextlib import AbstractContextManager, ExitStack, contextmanager
from dataclasses import dataclass, field
from datetime import timedelta
from functools import cached_property
from zlib import crc32

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from timebraid.functions.clock import to_micros
from timebraid.joins import output_topic
from timebraid.model import CUSTOMERS_TOPIC, INPUT_FORMATS, ORDERS_TOPIC, RecordFormat
from timebraid.operators.decoding import fail_on_invalid
from timebraid.session import configured, run_concurrently
from timebraid.sources.folder import Folder
from timebraid.sources.logs import (
    PAYLOAD_COLUMNS,
    Logs,
    Quarantine,
    split_valid_and_rejected,
    prune_columns,
    union,
)
from timebraid.sources.scratch import scratch_scope, stage
from timebraid.sources.topics import Topic, Topics
from timebraid.streaming.backlog import Backlog
from timebraid.streaming.inbox import Inbox
from timebraid.streaming.keyed_state import KeyedState

# RocksDB keeps Spark's state off-heap, and changelog checkpointing persists only the changes.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_AVAILABLE_NOW_TRIGGER = {"availableNow": True}
_ZERO_INTERVAL_TRIGGER = {"processingTime": "0 seconds"}


@dataclass(frozen=True)
class Deployment:
    """Runtime configuration for streaming jobs.

    Attributes:
        topics: Provides the input topics and each job's ``<name>-topic`` output.
        state: Shared root folder. Each job stores its checkpoint, state and rejects in ``state/<name>``.
        interval: Trigger interval at which a running job processes and checkpoints a micro-batch.
        strict: Fail on an invalid record instead of quarantining it.
        trace: Make join jobs write one human-readable line per result to ``state/<name>/trace``.
        state_partitions: Number of state store partitions, fixed when a job first starts.
            Defaults to the session's number of shuffle partitions.
        formats: Expected payload format of each input topic.
        step_records: Maximum number of records per micro-batch, across all input topics. The value
            may change between runs, but the limit cannot be added or removed after the first start.
        source: Optional factory for an input topic's stream, used instead of reading from ``topics``.
    """

    topics: Topics
    state: Folder
    interval: timedelta = timedelta(seconds=1)
    strict: bool = False
    trace: bool = False
    state_partitions: int | None = None
    formats: Mapping[str, RecordFormat] = field(default_factory=INPUT_FORMATS.copy)
    step_records: int | None = None
    source: Callable[[str], DataFrame] | None = None

    def input_stream(self, topic: str) -> DataFrame:
        """Read an input topic as a stream, starting from its earliest record."""
        return (
            self.source(topic) if self.source else self.topics.open(topic).read_stream()
        )

    def state_settings(self) -> dict[str, str]:
        """Return the session settings for a query that uses Spark's state store."""
        partition_conf = (
            {"spark.sql.shuffle.partitions": str(self.state_partitions)}
            if self.state_partitions
            else {}
        )
        return STATE_SETTINGS | partition_conf


class StreamingJob(ABC):
    """Base class for a streaming query that resumes from the checkpoint stored under its name.

    Spark retries a micro-batch if the query stopped before the batch was committed. All writes
    are keyed by batch ID, so reprocessing is idempotent.
    """

    inputs: tuple[str, ...] = (ORDERS_TOPIC, CUSTOMERS_TOPIC)
    output_mode = "append"
    uses_state_store = False

    def __init__(self, deployment: Deployment, name: str, clock: str = "arrival_ts"):
        self.deployment = deployment
        self.name, self.clock = name, clock
        self.home = deployment.state / name
        self.spark = self.home.spark
        self.quarantine = Quarantine(self.home / "rejects")
        self.output: Topic | None = None
        self.state: KeyedState | None = None
        uses_backlog = deployment.step_records is not None and self.inputs
        self.backlog = (
            Backlog(self.home / "backlog", deployment.step_records, clock)
            if uses_backlog
            else None
        )

    @abstractmethod
    def stream(self) -> DataFrame:
        """Build the streaming DataFrame that the job processes."""

    @abstractmethod
    def handle(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch and write its output."""

    def release(self) -> None:
        """Flush the results that are still buffered at the end of the input."""

    def settings(self) -> dict[str, str]:
        """Return the session settings that apply only to this job's query."""
        return self.deployment.state_settings() if self.uses_state_store else {}

    @contextmanager
    def running(self) -> Iterator[StreamingQuery]:
        """Run the job and stop it cleanly on exit. Job failures propagate to the yielded query."""
        with self._run(
            {"processingTime": f"{to_micros(self.deployment.interval)} microseconds"}
        ) as query:
            yield query

    def catch_up(self) -> None:
        """Process all currently available input, then stop."""
        with self._run(_AVAILABLE_NOW_TRIGGER) as query:
            query.awaitTermination()

    def finish(self) -> None:
        """Mark a caught-up job as permanently finished and flush its buffered results."""
        (self.home / "finished").create()
        with scratch_scope():
            self.release()

    @contextmanager
    def state_open(self) -> Iterator[None]:
        """Keep the keyed state open across job restarts for the duration of the context."""
        if self.state is None or self.state.query:
            yield
            return
        self.state.open(self.deployment.state_settings())
        try:
            yield
            if not self.finished:
                self.state.flush(self.next_batch_id)
        finally:
            self.state.close()

    @property
    def finished(self) -> bool:
        """Whether the job has been marked as finished."""
        return (self.home / "finished").exists()

    @property
    def progress(self) -> Folder:
        """The job's Spark checkpoint location."""
        return self.home / "progress"

    @property
    def next_batch_id(self) -> int:
        """The ID of the first uncommitted micro-batch."""
        return max(map(int, (self.progress / "commits").names()), default=-1) + 1

    def open_output(self, schema: str) -> Topic:
        """Open the job's output topic."""
        return self.deployment.topics.open(output_topic(self.name), schema)

    def decoded_inputs(self, *topics: str) -> DataFrame:
        """Decode the input topics into a single stream, with a rejection ``reason`` on invalid records."""
        streams = {topic: self._input_streams[topic] for topic in topics or self.inputs}
        decoded_df = Logs(streams, self.deployment.formats).decoded()
        return fail_on_invalid(decoded_df) if self.deployment.strict else decoded_df

    @cached_property
    def _input_streams(self) -> dict[str, DataFrame]:
        if not self.backlog:
            return {topic: self.deployment.input_stream(topic) for topic in self.inputs}
        backlog_df = self.backlog.inbox.stream()
        return {topic: backlog_df.where(col("topic") == topic) for topic in self.inputs}

    @cached_property
    def _stream(self) -> DataFrame:
        return self.stream()

    @contextmanager
    def _run(self, trigger: dict) -> Iterator[StreamingQuery]:
        """Start the job's queries and yield the one that reads the input topics using ``trigger``."""
        self._require_startable()
        with self.state_open(), ExitStack() as stack:
            if not self.backlog:
                yield stack.enter_context(self._handling(trigger))
                return
            stack.callback(self.backlog.inbox.sweep)
            processing_query = stack.enter_context(
                self._handling(_ZERO_INTERVAL_TRIGGER)
            )
            yield stack.enter_context(self._cutting(processing_query, trigger))

    def _handling(self, trigger: dict) -> AbstractContextManager[StreamingQuery]:
        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            if self.backlog:
                self.backlog.inbox.sweep()
            with scratch_scope():
                # Evaluating a batch updates Spark's state, so it must be materialized exactly once,
                # even on a retry whose writes have already completed.
                self.handle(
                    stage(batch_df) if self.uses_state_store else batch_df, batch_id
                )

        writer = self._stream.writeStream.outputMode(self.output_mode).foreachBatch(
            process_batch
        )
        return self._started(
            writer.trigger(**trigger), self.progress, self.settings() | Inbox.SETTINGS
        )

    def _cutting(
        self, processing_query: StreamingQuery, trigger: dict
    ) -> AbstractContextManager[StreamingQuery]:
        def drain_backlog(batch_df: DataFrame, batch_id: int) -> None:
            records_df = batch_df.withColumn("is_order", col("topic") == ORDERS_TOPIC)
            self.backlog.work_off(
                self.deployment.topics.interleave(records_df),
                batch_id,
                processing_query,
            )

        input_df = union(
            self.deployment.input_stream(topic).withColumn("topic", lit(topic))
            for topic in self.inputs
        )
        writer = input_df.writeStream.foreachBatch(drain_backlog)
        return self._started(
            writer.trigger(**trigger),
            self.backlog.folder / "progress",
            Backlog.SETTINGS,
        )

    @contextmanager
    def _started(
        self, writer: DataStreamWriter, checkpoint: Folder, settings: dict
    ) -> Iterator[StreamingQuery]:
        # The suffix lets multiple deployments of the same job run in one session.
        name = f"{self.name}@{crc32(checkpoint.path.encode()):08x}"
        with configured(self.spark, settings):
            query = (
                writer.queryName(name)
                .option("checkpointLocation", checkpoint.path)
                .start()
            )
        try:
            yield query
        finally:
            query.stop()

    def _require_startable(self) -> None:
        if self.finished:
            raise RuntimeError(
                f"{self.name} has finished; more input would contradict its last results"
            )
        if (
            self.output
            and self.output.has(batch_part_name(0))
            and not self.progress.exists()
        ):
            raise RuntimeError(
                f"{self.name} has output but no saved progress; new results would pass for repeats"
            )
        if (
            self.progress.exists()
            and bool(self.backlog) != (self.home / "backlog").exists()
        ):
            change = "begin" if self.backlog else "cease"
            raise RuntimeError(
                f"{self.name} cannot {change} to take steps; it would read its input again"
            )


class OrderedRecordJob(StreamingJob):
    """Base class for jobs whose results depend on the exact order of the input records.

    Spark's stateful operators either treat a micro-batch as unordered or send all rows for a key
    to one task. These jobs instead apply the batch operators, which preserve ordering and split
    hot keys, to each micro-batch, and look up the prior state for the keys in that batch.
    """

    columns: tuple[str, ...] = PAYLOAD_COLUMNS

    @abstractmethod
    def process(self, records_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch of valid records, writing its results and state updates."""

    def stream(self) -> DataFrame:
        return prune_columns(self.decoded_inputs(), *self.columns)

    def handle(self, batch_df: DataFrame, batch_id: int) -> None:
        valid_df, rejected_df, has_rejects = split_valid_and_rejected(
            batch_df, *self.columns
        )
        actions = [lambda: self.process(self.in_arrival_order(valid_df), batch_id)]
        if has_rejects:
            actions.append(
                lambda: self.quarantine.append(rejected_df, batch_part_name(batch_id))
            )
        run_concurrently(self.spark, *actions)

    def in_arrival_order(self, records_df: DataFrame) -> DataFrame:
        """Assign the ``arrival_ts`` that defines processing order. Backlog records already have it."""
        return (
            records_df
            if self.backlog
            else self.deployment.topics.interleave(records_df)
        )


def batch_part_name(batch_id: int) -> str:
    """Return the part name used when a micro-batch appends to a log."""
    return f"batch-{batch_id:012d}"
