"""Streaming point-in-time join on record time, with a grace period for late tier records."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    desc,
    greatest,
    inline,
    isnotnull,
    lit,
    row_number,
    struct,
    unix_micros,
    when,
)

from timebraid.functions.clock import to_micros, shift_timestamp
from timebraid.joins import JoinSpec
from timebraid.model import LOG_ARRIVAL_ORDER
from timebraid.operators.bitemporal import bitemporal_join
from timebraid.operators.sizing import broadcast_if_small
from timebraid.session import run_concurrently
from timebraid.sources.dataset import Dataset
from timebraid.sources.logs import RECORD_SCHEMA, build_join_sides, union
from timebraid.sources.tables import AppendTable, VersionedTable
from timebraid.streaming.job import Deployment, batch_part_name
from timebraid.streaming.join_job import JoinJob
from timebraid.streaming.keyed_state import KeyedState
from timebraid.streaming.replay import Replay

VERSIONED_JOIN = JoinSpec("customer-orders-versioned", windowed=False, how="left")

_TIER_VERSION_SCHEMA = "tier string, record_ts timestamp, arrival_ts timestamp, log_partition bigint, log_offset bigint"


class VersionedJoinJob(JoinJob):
    """Joins each order to the tier in effect at its record time, as known ``wait`` after the order arrived.

    Each record is buffered until another arrives more than ``wait`` after it. Orders are then joined
    and emitted, and tier versions are appended to the history table. The latest ``recent_versions``
    versions per customer are also kept in the state store, so the history table is read only for
    orders older than all of them.
    """

    def __init__(
        self,
        deployment: Deployment,
        wait: timedelta = timedelta(seconds=60),
        recent_versions: int = 32,
    ):
        super().__init__(deployment, VERSIONED_JOIN)
        self.wait = wait
        self.recent_versions = recent_versions
        self.waiting = VersionedTable(self.home / "waiting", RECORD_SCHEMA)
        self.history = AppendTable(
            self.home / "history", f"customer_id string, {_TIER_VERSION_SCHEMA}"
        )
        state_schema = f"customer_id string, versions array<struct<{_TIER_VERSION_SCHEMA}>>, covered_from timestamp"
        self.state = KeyedState(self.home / "recent", state_schema)

    def process(self, records_df: DataFrame, batch_id: int) -> None:
        max_arrival_us = records_df.agg(F.max(unix_micros("arrival_ts"))).first()[0]
        is_due = coalesce(
            unix_micros("arrival_ts") + to_micros(self.wait) < max_arrival_us,
            lit(False),
        )
        pending_df = records_df.unionByName(self.waiting.read(before=batch_id))
        state_df = self.state.get(pending_df.where(is_due), batch_id)
        due_versions_df = pending_df.where(is_due & ~col("is_order")).select(
            *self.history.schema.names
        )
        run_concurrently(
            self.spark,
            lambda: self._answer(
                pending_df.where(is_due | ~col("is_order")), state_df, batch_id
            ),
            lambda: self.waiting.replace(pending_df.where(~is_due), batch_id),
            lambda: self.history.append_if_any(
                due_versions_df, batch_part_name(batch_id)
            ),
            lambda: self.state.put(self._newest(due_versions_df, state_df), batch_id),
        )

    def release(self) -> None:
        pending_df = self.waiting.read()
        batch_id = self.next_batch_id
        with self.state_open():
            self._answer(pending_df, self.state.get(pending_df, batch_id), batch_id)

    def _answer(
        self, pending_df: DataFrame, state_df: DataFrame, batch_id: int
    ) -> None:
        """Join and emit the orders in ``pending_df``. Duplicate tier versions do not affect the result."""
        versions_df = state_df.select("customer_id", inline("versions"))
        truncated_df = state_df.where(isnotnull("covered_from")).select(
            "customer_id", "covered_from"
        )
        oldest_orders_df = (
            pending_df.where("is_order")
            .groupBy("customer_id")
            .agg(F.min("record_ts").alias("oldest"))
        )
        history_keys_df = broadcast_if_small(
            oldest_orders_df.join(truncated_df, "customer_id").where(
                "oldest < covered_from"
            )
        )
        if not history_keys_df.isEmpty():
            versions_df = versions_df.unionByName(
                self.history.read().join(history_keys_df, "customer_id", "left_semi")
            )
        records_df = union([pending_df, versions_df.withColumn("is_order", lit(False))])
        join_input_df = records_df.withColumn(
            "deadline", shift_timestamp("arrival_ts", self.wait)
        )
        self.emit(
            bitemporal_join(
                *build_join_sides(join_input_df, "record_ts"),
                "customer_id",
                "deadline",
                "arrival_ts",
            ),
            batch_id,
        )

    def _newest(self, due_versions_df: DataFrame, state_df: DataFrame) -> DataFrame:
        """Build the updated state for the customers in ``due_versions_df``, keeping their latest versions.

        ``covered_from`` is null until a customer reaches the version limit, meaning the state has their full history.
        """
        prior_state_df = state_df.join(due_versions_df, "customer_id", "left_semi")
        versions_df = union(
            [
                due_versions_df,
                prior_state_df.select(
                    "customer_id", "covered_from", inline("versions")
                ),
            ]
        )
        newest_first = Window.partitionBy("customer_id").orderBy(
            *map(desc, ("record_ts", *LOG_ARRIVAL_ORDER))
        )
        rank = col("rank")
        latest_df = versions_df.withColumn(
            "rank", row_number().over(newest_first)
        ).where(rank <= self.recent_versions)
        cutoff_ts = when(rank == self.recent_versions, col("record_ts"))
        return latest_df.groupBy("customer_id").agg(
            collect_list(struct(*due_versions_df.drop("customer_id").columns)).alias(
                "versions"
            ),
            F.max(greatest("covered_from", cutoff_ts)).alias("covered_from"),
        )


def stream_table_join_versioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream both logs through the point-in-time join with a one-minute grace period."""
    replay = Replay(Dataset(spark, data_dir).logs())
    job = VersionedJoinJob(replay.deployment)
    replay.run(job)
    return job.results("order_partition", "order_offset", "tier_record_ts").select(
        col("order_partition").alias("log_partition"),
        col("order_offset").alias("log_offset"),
        "order_id",
        "customer_tier",
        "tier_record_ts",
    )
