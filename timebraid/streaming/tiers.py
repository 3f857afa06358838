"""Streaming jobs that derive current tiers and a tier change feed from the customer log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    equal_null,
    from_json,
    isnotnull,
    lit,
    struct,
)

from timebraid.functions import wire
from timebraid.model import (
    CUSTOMERS_TOPIC,
    LOG_ARRIVAL_ORDER,
    POSITION_COLUMNS,
    Member,
    RecordFormat,
)
from timebraid.operators.latest import keep_latest
from timebraid.operators.timeline import Timeline, closest
from timebraid.session import run_concurrently
from timebraid.sources.dataset import Dataset
from timebraid.sources.logs import union
from timebraid.sources.scratch import stage
from timebraid.sources.tables import VersionedTable
from timebraid.streaming.job import Deployment, OrderedRecordJob, batch_part_name
from timebraid.streaming.keyed_state import KeyedState
from timebraid.streaming.replay import Replay

TIER_CHANGE_FORMAT = RecordFormat(
    members=(
        Member("customerId", "customer_id"),
        Member("oldTier", "old_tier"),
        Member("newTier", "new_tier"),
    ),
    key_column="customer_id",
)


class CurrentTiersJob(OrderedRecordJob):
    """Maintains a table with the latest record (by arrival order) and the record count for each customer."""

    inputs = (CUSTOMERS_TOPIC,)
    columns = ("tier", "payload_ts")
    SCHEMA = "customer_id string, tier string, customer_ts timestamp, record_ts timestamp, versions bigint"

    def __init__(self, deployment: Deployment, name: str = "current-tiers"):
        super().__init__(deployment, name)
        self.table = VersionedTable(
            self.home / "table", self.SCHEMA, key=["customer_id"]
        )
        self.state = KeyedState(
            self.home / "counts", "customer_id string, versions bigint"
        )

    def process(self, records_df: DataFrame, batch_id: int) -> None:
        latest_df = keep_latest(
            records_df, "customer_id", LOG_ARRIVAL_ORDER, new=count("*")
        )
        joined_df = latest_df.join(
            self.state.get(records_df, batch_id), "customer_id", "left"
        )
        version_count = col("new") + coalesce("versions", lit(0))
        updates_df = stage(
            joined_df.withColumns(
                {"versions": version_count, "customer_ts": col("payload_ts")}
            )
        )
        run_concurrently(
            self.spark,
            lambda: self.table.upsert(updates_df, batch_id),
            lambda: self.state.put(updates_df, batch_id),
        )


class TierChangesJob(OrderedRecordJob):
    """Emits a message with the old and new tier whenever a customer's tier changes."""

    inputs = (CUSTOMERS_TOPIC,)
    columns = ("tier", "payload_ts")
    OUTPUT = "msg_key string, msg_value string, record_ts timestamp, source_partition bigint, source_offset bigint"

    def __init__(self, deployment: Deployment, name: str = "tier-changes"):
        super().__init__(deployment, name)
        self.output = self.open_output(self.OUTPUT)
        self.state = KeyedState(self.home / "tiers", "customer_id string, tier string")

    def process(self, records_df: DataFrame, batch_id: int) -> None:
        run_concurrently(
            self.spark,
            lambda: self.output.append(
                self._changes(records_df, batch_id), batch_part_name(batch_id)
            ),
            lambda: self.state.put(
                keep_latest(records_df, "customer_id", LOG_ARRIVAL_ORDER), batch_id
            ),
        )

    def results(self) -> DataFrame:
        """Return the tier changes emitted so far, each with the partition and offset of its source record."""
        output_df = self.output.read().withColumn(
            "message", from_json("msg_value", wire.wire_schema(TIER_CHANGE_FORMAT))
        )
        return output_df.select(
            col("source_partition").alias("log_partition"),
            col("source_offset").alias("log_offset"),
            "record_ts",
            *wire.from_wire(col("message"), TIER_CHANGE_FORMAT),
        ).select(*POSITION_COLUMNS, "customer_id", "record_ts", "old_tier", "new_tier")

    def _changes(self, records_df: DataFrame, batch_id: int) -> DataFrame:
        state_df = self.state.get(records_df, batch_id)
        # State rows have a null arrival time, so they sort before the customer's new records.
        timeline = Timeline.of(
            union([records_df, state_df]), ["customer_id"], LOG_ARRIVAL_ORDER
        )
        tiers_df = timeline.with_running(
            old_tier=closest("tier").before()
        ).rows.withColumnRenamed("tier", "new_tier")
        return tiers_df.where(
            isnotnull("arrival_ts") & ~equal_null("old_tier", "new_tier")
        ).select(
            col(TIER_CHANGE_FORMAT.key_column).alias("msg_key"),
            wire.encode(
                struct(*TIER_CHANGE_FORMAT.columns, "payload_ts"), TIER_CHANGE_FORMAT
            ).alias("msg_value"),
            "record_ts",
            col("log_partition").alias("source_partition"),
            col("log_offset").alias("source_offset"),
        )


def stream_latest_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the customer log into a table of each customer's current tier."""
    replay = Replay(Dataset(spark, data_dir).logs(CUSTOMERS_TOPIC))
    job = CurrentTiersJob(replay.deployment)
    replay.run(job)
    return job.table.read()


def stream_tier_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the customer log into a tier change feed, skipping no-op updates."""
    replay = Replay(Dataset(spark, data_dir).logs(CUSTOMERS_TOPIC))
    job = TierChangesJob(replay.deployment)
    replay.run(job)
    return job.results()
