"""Kafka topics, accessed through Spark's connector (``spark-sql-kafka-0-10``).

Reads start at the earliest offsets, and writes must be acknowledged by all in-sync replicas. The
connector cannot detect duplicate writes, so delivery is at least once.

Columns with no corresponding Kafka record field, such as a join result's source partitions and offsets,
are serialized as JSON in a single header. So is the record timestamp, which Kafka would otherwise
set to the send time. Consumers that only need keys and values can ignore the header.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    current_timestamp,
    from_json,
    get,
    lit,
    struct,
    to_json,
)
from pyspark.sql.types import StructType

from timebraid.model import ENVELOPE_SCHEMA
from timebraid.operators.timeline import Timeline, max_of
from timebraid.sources.topics import with_message_value

CONNECTOR = "kafka"

_HEADER_KEY = "timebraid"
_HEADER_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}
_BROKER_COLUMNS = {
    "topic",
    "log_partition",
    "log_offset",
    "msg_key",
    "msg_value",
    "arrival_ts",
}


@dataclass(frozen=True)
class BrokerTopic:
    """A Kafka topic that is read and written with a given log schema."""

    spark: SparkSession
    options: Mapping[str, str]
    name: str
    schema: StructType

    def read(self) -> DataFrame:
        return self._from_broker(
            self.spark.read.format(CONNECTOR).options(**self._subscription).load()
        )

    def read_stream(self) -> DataFrame:
        reader = self.spark.readStream.format(CONNECTOR).options(**self._subscription)
        return self._from_broker(reader.load())

    def has(self, part: str) -> bool:
        return False

    def append(self, rows: DataFrame, part: str) -> None:
        header_value = to_json(struct(*self._carried.names), _HEADER_JSON_OPTIONS).cast(
            "binary"
        )
        records = rows.select(
            col("msg_key").cast("binary").alias("key"),
            col("msg_value").cast("binary").alias("value"),
            array(
                struct(lit(_HEADER_KEY).alias("key"), header_value.alias("value"))
            ).alias("headers"),
        )
        options = {"kafka.acks": "all", **self.options, "topic": self.name}
        records.write.format(CONNECTOR).options(**options).mode("append").save()

    @property
    def _subscription(self) -> dict[str, str]:
        required_options = {"subscribe": self.name, "includeHeaders": "true"}
        return {"startingOffsets": "earliest", **self.options, **required_options}

    @property
    def _carried(self) -> StructType:
        return StructType(
            [column for column in self.schema if column.name not in _BROKER_COLUMNS]
        )

    def _from_broker(self, records: DataFrame) -> DataFrame:
        header_value = get(
            F.filter("headers", lambda header: header["key"] == _HEADER_KEY), 0
        )["value"]
        header_fields = from_json(
            header_value.cast("string"), self._carried, _HEADER_JSON_OPTIONS
        )
        columns = {name: header_fields[name] for name in self._carried.names} | {
            "topic": col("topic"),
            "log_partition": col("partition").cast("bigint"),
            "log_offset": col("offset"),
            "msg_key": col("key").cast("string"),
            "msg_value": col("value").cast("string"),
            "record_ts": coalesce(header_fields["record_ts"], "timestamp"),
            "arrival_ts": current_timestamp(),
        }
        return records.select(
            *(columns[name].alias(name) for name in self.schema.names)
        )


@dataclass(frozen=True)
class BrokerTopics:
    """Kafka topics reached through a list of bootstrap servers; ``options`` are passed to the connector."""

    spark: SparkSession
    servers: str
    options: Mapping[str, str] = field(default_factory=dict)

    def open(self, topic: str, schema: str = ENVELOPE_SCHEMA) -> BrokerTopic:
        options = {**self.options, "kafka.bootstrap.servers": self.servers}
        return BrokerTopic(self.spark, options, topic, StructType.fromDDL(schema))

    def publish(
        self,
        topic: str,
        messages: DataFrame,
        sequence: Sequence[str],
        partitions: int,
        part: str,
        value: Column | None = None,
    ) -> int:
        """Publish messages. Kafka assigns partitions and offsets; per-key ordering holds only within one producer."""
        sorted_messages = messages.repartition("msg_key").sortWithinPartitions(
            *sequence
        )
        self.open(topic).append(with_message_value(sorted_messages, value), part)
        return messages.count()

    def interleave(self, records: DataFrame) -> DataFrame:
        """Merge partitions as a consumer would: by record timestamp, preserving each partition's offset order.

        Kafka does not report arrival times, so the input ``arrival_ts`` holds the read time.
        """
        timeline = Timeline.of(
            records.drop("arrival_ts"), ["is_order", "log_partition"], ["log_offset"]
        )
        return timeline.with_running(arrival_ts=max_of("record_ts")).rows.select(
            *records.columns
        )
