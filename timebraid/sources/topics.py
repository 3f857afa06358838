"""Interfaces for topics (named logs of keyed messages) and a file-backed implementation."""

import json
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, get, lit, pmod, when, xxhash64

from timebraid.model import ENVELOPE_SCHEMA
from timebraid.operators.timeline import Timeline, count_of, max_of
from timebraid.sources.folder import Folder
from timebraid.sources.tables import AppendTable

# The JSON payloads are mostly digits, which Parquet's default codec does not compress.
LOG_OPTIONS = {"compression": "zstd"}

_NEXT_OFFSETS_FILE = "_next_offsets.json"


class Topic(Protocol):
    """A log whose rows have at least ``msg_key``, ``msg_value`` and ``record_ts``."""

    def read(self) -> DataFrame:
        """Read all retained records."""

    def read_stream(self) -> DataFrame:
        """Read the log as a stream, starting from its earliest record."""

    def has(self, part: str) -> bool:
        """Return whether the topic is known to contain the part already."""

    def append(self, rows: DataFrame, part: str) -> None:
        """Append rows; ``part`` identifies the write so that retries can be detected."""


class Topics(Protocol):
    """A storage backend for topics: a folder or a broker."""

    def open(self, topic: str, schema: str = ENVELOPE_SCHEMA) -> Topic:
        """Open the topic for reading and writing with the given schema."""

    def publish(
        self,
        topic: str,
        messages_df: DataFrame,
        order_by: Sequence[str],
        num_partitions: int,
        part: str,
        value: Column | None = None,
    ) -> int | None:
        """Append new messages to an input topic, ordering each key's messages by ``order_by``.

        ``value`` computes ``msg_value`` after sorting, so that only its input fields are shuffled.
        Returns the message count, or None if the topic already contains the part.
        """

    def interleave(self, records_df: DataFrame) -> DataFrame:
        """Return a batch of decoded records with ``arrival_ts`` defining their processing order."""


@dataclass(frozen=True)
class FolderTopics:
    """Topics stored as Parquet folders under a root folder, with exactly-once appends."""

    root: Folder

    def open(self, topic: str, schema: str = ENVELOPE_SCHEMA) -> AppendTable:
        return AppendTable(self.root / topic, schema, **LOG_OPTIONS)

    def publish(
        self,
        topic: str,
        messages_df: DataFrame,
        order_by: Sequence[str],
        num_partitions: int,
        part: str,
        value: Column | None = None,
    ) -> int | None:
        """Publish a part along with its partition end offsets, so the next publish need not scan any records."""
        log = self.open(topic)
        if log.has(part):
            return None
        start_offsets = _read_next_offsets(log, num_partitions)
        records_df = with_message_value(
            assign_partitions_and_offsets(
                messages_df, order_by, num_partitions, start_offsets
            ),
            value,
        )
        observation = Observation()
        staging_folder = log.prepare(
            records_df.withColumn("topic", lit(topic)).observe(
                observation, _next_offsets(num_partitions)
            )
        )
        end_offsets = start_offsets | _offsets_by_partition(
            observation.get["next_offsets"]
        )
        (staging_folder / _NEXT_OFFSETS_FILE).write_bytes(
            json.dumps(
                [end_offsets[partition] for partition in range(num_partitions)]
            ).encode()
        )
        staging_folder.move_to(log.part(part))
        return end_offsets.total() - start_offsets.total()

    def interleave(self, records_df: DataFrame) -> DataFrame:
        return records_df


def assign_partitions_and_offsets(
    messages_df: DataFrame,
    order_by: Sequence[str],
    num_partitions: int,
    next_offsets: Mapping[int, int] | None = None,
) -> DataFrame:
    """Add ``log_partition``, a hash of ``msg_key``, and a contiguous ``log_offset`` ordered by ``order_by``.

    A log has far fewer partitions than a cluster has cores, so each is numbered in parallel slices.
    If there is no ``arrival_ts`` column, it defaults to the partition's running maximum of ``record_ts``.
    """
    if num_partitions < 1:
        raise ValueError("a log needs at least one partition")
    start_offset = lit(0)
    if next_offsets:
        start_offsets = [
            next_offsets.get(partition, 0) for partition in range(num_partitions)
        ]
        start_offset = get(lit(start_offsets), col("log_partition").cast("int"))
    partitioned_df = messages_df.withColumn(
        "log_partition", pmod(xxhash64("msg_key"), lit(num_partitions))
    )
    arrival_aggregate = (
        {}
        if "arrival_ts" in messages_df.columns
        else {"arrival_ts": max_of("record_ts")}
    )
    timeline = Timeline.of(partitioned_df, ["log_partition"], order_by)
    numbered_df = timeline.with_running(_number=count_of(), **arrival_aggregate).rows
    return numbered_df.withColumn("log_offset", start_offset + col("_number") - 1).drop(
        "_number"
    )


def with_message_value(messages_df: DataFrame, value: Column | None) -> DataFrame:
    """Set ``msg_value`` to ``value``, or return the messages unchanged if it is None."""
    return messages_df if value is None else messages_df.withColumn("msg_value", value)


def _read_next_offsets(log: AppendTable, num_partitions: int) -> Counter[int]:
    """Return each partition's next offset. Only parts with no offsets file (copied in, not published) are scanned."""
    end_offsets, paths_to_scan = Counter(), []
    for part_folder in map(log.part, log.parts()):
        if not (part_folder / _NEXT_OFFSETS_FILE).exists():
            paths_to_scan.append(part_folder.path)
            continue
        saved_offsets = json.loads((part_folder / _NEXT_OFFSETS_FILE).read_text())
        if len(saved_offsets) != num_partitions:
            raise ValueError(
                f"the topic has {len(saved_offsets)} partitions; with {num_partitions} its keys would move"
            )
        end_offsets |= _offsets_by_partition(saved_offsets)
    if paths_to_scan:
        records_df = log.folder.spark.read.schema(ENVELOPE_SCHEMA).parquet(
            *paths_to_scan
        )
        end_offsets |= _offsets_by_partition(
            records_df.agg(_next_offsets(num_partitions)).first()["next_offsets"]
        )
    return end_offsets


def _next_offsets(num_partitions: int) -> Column:
    """Build an aggregate of each partition's next offset, or 0 if the partition is empty.

    It needs no grouping, so it can be observed during a write.
    """
    offsets = (
        when(col("log_partition") == partition, col("log_offset"))
        for partition in range(num_partitions)
    )
    return array(*(coalesce(F.max(offset) + 1, lit(0)) for offset in offsets)).alias(
        "next_offsets"
    )


def _offsets_by_partition(offsets: Sequence[int]) -> Counter[int]:
    return Counter(dict(enumerate(offsets)))
