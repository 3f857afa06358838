"""Batch-publish the producers' tables as keyed JSON logs."""

import logging
from datetime import datetime, timezone
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    from_json,
    isnotnull,
    lit,
    replace,
    struct,
    substring_index,
    when,
    xxhash64,
)

from timebraid.functions import shop, wire
from timebraid.model import (
    CUSTOMER_FORMAT,
    CUSTOMERS_TOPIC,
    ENVELOPE_SCHEMA,
    ORDER_FORMAT,
    ORDERS_TOPIC,
    POSITION_COLUMNS,
    RecordFormat,
)
from timebraid.operators.timeline import Timeline, count_of
from timebraid.session import configured
from timebraid.sources.dataset import Dataset
from timebraid.sources.folder import Folder
from timebraid.sources.logs import union
from timebraid.sources.scratch import (
    COMPRESSED_OPTIONS,
    create_scratch_folder,
    scratch_scope,
    stage,
)
from timebraid.sources.tables import CONCURRENT_WRITE_SETTINGS, AppendTable
from timebraid.sources.topics import FolderTopics, Topics

log = logging.getLogger(__name__)

ORDER_PARTITIONS = 12
CUSTOMER_PARTITIONS = 8
ROTATION_TIME = datetime(2024, 1, 8, tzinfo=timezone.utc)


class _SourceSpec(NamedTuple):
    """A source table with its validity predicate (``complete``), derived ``fields`` and sort key (``turn``)."""

    name: str
    rows: DataFrame
    record_format: RecordFormat
    complete: Column
    fields: dict[str, Column]
    turn: Column

    def messages(self) -> tuple[DataFrame, DataFrame]:
        """Deduplicate the table and split it into unserialized messages and incomplete rows in a single scan.

        Each message has ``msg_key``, ``record_ts``, its remaining fields and the sort key ``turn``.
        """
        validation_columns = {
            "_complete": self.complete,
            "_original": when(~self.complete, struct("*")),
        }
        rows = (
            self.rows.distinct()
            .withColumns(validation_columns)
            .withColumns(self.fields)
        )
        message_columns = (
            col(field).alias(column) for field, column in self._columns().items()
        )
        with configured(rows.sparkSession, CONCURRENT_WRITE_SETTINGS):
            staged = stage(
                rows.select(
                    *message_columns, self.turn.alias("turn"), *validation_columns
                ),
                COMPRESSED_OPTIONS,
                "_complete",
            )
        return staged.where("_complete").drop(*validation_columns), staged.where(
            ~col("_complete")
        ).select("_original.*")

    def value(self) -> Column:
        """Return an expression that serializes a row of ``messages`` to JSON."""
        payload_fields = (
            col(column).alias(field) for field, column in self._columns().items()
        )
        return wire.encode(struct(*payload_fields), self.record_format)

    def _columns(self) -> dict[str, str]:
        envelope_columns = {
            self.record_format.key_column: "msg_key",
            "payload_ts": "record_ts",
        }
        return {field: field for field in self.record_format.columns} | envelope_columns


class PublishError(RuntimeError):
    """Raised when a write to a topic fails. Retrying the same part is safe."""


class Publisher:
    """Writes tables to topics, and their incomplete rows to ``quarantine/<source>``.

    Each call takes a ``part`` name and returns the number of messages written. Writes to folder topics
    are idempotent per source and part: a duplicate call writes nothing, logs a warning and returns None.
    """

    def __init__(self, topics: Topics, quarantine: Folder):
        self.topics = topics
        self.quarantine = quarantine

    def orders(
        self,
        outbox: DataFrame,
        part: str,
        topic: str = ORDERS_TOPIC,
        partitions: int = ORDER_PARTITIONS,
    ) -> int | None:
        """Publish complete, deduplicated orders, keyed by order id and sorted by sequence number."""
        is_complete = (
            _both_not_null("customer_id", "product_id")
            & shop.finite_or_null("amount").isNotNull()
        )
        fields = {
            "order_id": shop.order_id(col("order_seq")),
            "payload_ts": col("created_ts"),
        }
        source = _SourceSpec(
            "orders", outbox, ORDER_FORMAT, is_complete, fields, col("order_seq")
        )
        return self._send(source, part, topic, partitions)

    def tier_changes(
        self,
        outbox: DataFrame,
        part: str,
        topic: str = CUSTOMERS_TOPIC,
        partitions: int = CUSTOMER_PARTITIONS,
    ) -> int | None:
        """Publish complete, deduplicated tier changes, keyed by customer and sorted by sequence number."""
        fields = {"payload_ts": col("changed_ts")}
        source = _SourceSpec(
            "changes",
            outbox,
            CUSTOMER_FORMAT,
            _both_not_null("customer_id", "tier"),
            fields,
            col("change_seq"),
        )
        return self._send(source, part, topic, partitions)

    def roster(
        self,
        roster: DataFrame,
        part: str,
        topic: str = CUSTOMERS_TOPIC,
        partitions: int = CUSTOMER_PARTITIONS,
    ) -> int | None:
        """Publish each roster customer's non-null tier, using ``updated_ts`` as the event time."""
        fields = {"payload_ts": col("updated_ts")}
        source = _SourceSpec(
            "roster",
            roster,
            CUSTOMER_FORMAT,
            _both_not_null("customer_id", "tier"),
            fields,
            xxhash64("customer_id"),
        )
        return self._send(source, part, topic, partitions)

    def rotation(
        self,
        roster: DataFrame,
        at: datetime,
        part: str,
        topic: str = CUSTOMERS_TOPIC,
        partitions: int = CUSTOMER_PARTITIONS,
    ) -> int | None:
        """Publish a change to the next tier for every roster customer, using ``at`` as the event time."""
        fields = {"tier": shop.next_tier(col("tier")), "payload_ts": lit(at)}
        source = _SourceSpec(
            "rotation",
            roster,
            CUSTOMER_FORMAT,
            isnotnull("customer_id"),
            fields,
            xxhash64("customer_id"),
        )
        return self._send(source, part, topic, partitions)

    def _send(
        self, source: _SourceSpec, part: str, topic: str, partitions: int
    ) -> int | None:
        part_name = source_part_name(source.name, part)
        if self.topics.open(topic).has(part_name):
            log.warning("Skipped part %s: %s holds it already", part_name, topic)
            return None

        quarantine_table = AppendTable(
            self.quarantine / source.name, source.rows.schema
        )
        try:
            with scratch_scope():
                messages, incomplete_rows = source.messages()
                quarantine_table.append(incomplete_rows, part)
                message_count = self.topics.publish(
                    topic, messages, ["turn"], partitions, part_name, source.value()
                )
        except Exception as error:
            log.error("Publishing part %s to %s failed", part_name, topic)
            raise PublishError(
                f"could not publish part {part_name} to {topic}: {error}"
            ) from error
        log.info(
            "Published part %s to %s: %s messages", part_name, topic, message_count
        )
        return message_count


def source_part_name(source: str, part: str) -> str:
    """Prefix a part name with its source, since sources that share a topic may use the same part names."""
    return f"{source}-{part}"


def publish_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the order outbox as a partitioned JSON log keyed by order id, and read it back."""
    publisher = create_scratch_publisher(spark)
    publisher.orders(Dataset(spark, data_dir).table("order_outbox"), "outbox")
    messages = _read_parsed_topic(publisher.topics, ORDERS_TOPIC, ORDER_FORMAT)
    return messages.select(
        "msg_key", "topic", *POSITION_COLUMNS, *ORDER_FORMAT.columns, "wire_time"
    )


def publish_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the tier outbox as a JSON log that preserves per-customer ordering."""
    publisher = create_scratch_publisher(spark)
    publisher.tier_changes(Dataset(spark, data_dir).table("tier_outbox"), "outbox")
    messages = _read_parsed_topic(publisher.topics, CUSTOMERS_TOPIC, CUSTOMER_FORMAT)
    numbered = (
        Timeline.of(messages, ["msg_key"], ["log_offset"])
        .with_running(key_position=count_of())
        .rows
    )
    return numbered.select(
        "msg_key",
        "key_position",
        "topic",
        *POSITION_COLUMNS,
        *CUSTOMER_FORMAT.columns,
        "wire_time",
    )


def tier_rotation(
    spark: SparkSession, data_dir: str, at: datetime = ROTATION_TIME
) -> DataFrame:
    """Move every roster customer to the next tier, and return the published changes."""
    roster = Dataset(spark, data_dir).table("customer_roster")
    publisher = create_scratch_publisher(spark)
    publisher.rotation(roster, at, "rotation")
    old_tiers = roster.select("customer_id", col("tier").alias("old_tier"))
    return old_tiers.join(
        _read_parsed_topic(publisher.topics, CUSTOMERS_TOPIC, CUSTOMER_FORMAT),
        "customer_id",
    ).select("customer_id", "old_tier", "tier", col("payload_ts").alias("changed_ts"))


def seed_and_update_customers(
    spark: SparkSession, data_dir: str, at: datetime = ROTATION_TIME
) -> DataFrame:
    """Seed one customer log from the roster, append the tier outbox and a rotation, and read it back."""
    dataset = Dataset(spark, data_dir)
    publisher = create_scratch_publisher(spark)
    publisher.roster(dataset.table("customer_roster"), "all")
    publisher.tier_changes(dataset.table("tier_outbox"), "all")
    publisher.rotation(dataset.table("customer_roster"), at, "all")

    topic = publisher.topics.open(CUSTOMERS_TOPIC)
    parts = (
        topic.part(source_part_name(source, "all")).read(ENVELOPE_SCHEMA)
        for source in ("roster", "changes", "rotation")
    )
    messages = union(
        _parse_records(part, CUSTOMER_FORMAT).withColumn("publish_no", lit(n))
        for n, part in enumerate(parts, 1)
    )
    numbered = (
        Timeline.of(messages, ["msg_key"], ["log_offset"])
        .with_running(key_position=count_of())
        .rows
    )
    return numbered.select(
        "msg_key",
        "key_position",
        "publish_no",
        *POSITION_COLUMNS,
        "tier",
        col("payload_ts").alias("customer_ts"),
    )


def create_scratch_publisher(spark: SparkSession) -> Publisher:
    """Create a publisher with temporary topics that last for the lifetime of the application."""
    root = create_scratch_folder(spark, "published")
    return Publisher(FolderTopics(root / "topics"), root / "incomplete")


def _both_not_null(first: str, second: str) -> Column:
    return isnotnull(first) & isnotnull(second)


def _read_parsed_topic(
    topics: Topics, topic: str, record_format: RecordFormat
) -> DataFrame:
    return _parse_records(topics.open(topic).read(), record_format)


def _parse_records(records: DataFrame, record_format: RecordFormat) -> DataFrame:
    parsed = records.withColumn(
        "message", from_json("msg_value", wire.wire_schema(record_format))
    )
    return parsed.select(
        "msg_key",
        "topic",
        *POSITION_COLUMNS,
        *wire.from_wire(col("message"), record_format),
        replace(substring_index("msg_value", ":", -1), lit("}")).alias("wire_time"),
    )
