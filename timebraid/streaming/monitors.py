"""Hourly aggregate tables, updated incrementally from the join output topics."""

from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from timebraid.functions.clock import utc_hour
from timebraid.functions.shop import match_kind
from timebraid.joins import (
    RESULT_SCHEMA,
    TABLE_LEFT,
    WINDOW_OUTER,
    JoinSpec,
    output_topic,
)
from timebraid.sources.dataset import Dataset
from timebraid.sources.tables import VersionedTable
from timebraid.streaming.job import Deployment, StreamingJob
from timebraid.streaming.replay import Replay
from timebraid.streaming.table_joins import TableJoinJob
from timebraid.streaming.window_joins import WindowJoinJob


class MonitorJob(StreamingJob):
    """Aggregates a join's output topic and upserts the totals changed by each micro-batch.

    No watermark is set: late results always count toward their own hour, and the state holds
    only one row per hour and group.
    """

    inputs = ()
    output_mode = "update"
    uses_state_store = True

    def __init__(
        self,
        deployment: Deployment,
        join: JoinSpec,
        suffix: str,
        schema: str,
        key: list[str],
    ):
        super().__init__(deployment, f"{join.name}-{suffix}")
        self.join = join
        self.table = VersionedTable(self.home / "table", schema, key)

    @abstractmethod
    def totals(self, results_df: DataFrame) -> DataFrame:
        """Aggregate the join's output records, which include an ``hour_start`` column."""

    def stream(self) -> DataFrame:
        results_df = self.deployment.topics.open(
            output_topic(self.join.name), RESULT_SCHEMA
        ).read_stream()
        return self.totals(results_df.withColumn("hour_start", utc_hour("record_ts")))

    def handle(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.upsert(batch_df, batch_id)


class RevenueJob(MonitorJob):
    """Computes order count and revenue per hour and tier from enriched orders."""

    SCHEMA = "hour_start timestamp, tier string, orders bigint, revenue double"

    def __init__(self, deployment: Deployment, join: JoinSpec = TABLE_LEFT):
        super().__init__(
            deployment, join, "revenue", self.SCHEMA, ["hour_start", "tier"]
        )

    def totals(self, results_df: DataFrame) -> DataFrame:
        return (
            self.join.decode(results_df, "hour_start")
            .groupBy("hour_start", col("customer_tier").alias("tier"))
            .agg(count("*").alias("orders"), F.sum("amount").alias("revenue"))
        )


class MatchRateJob(MonitorJob):
    """Counts matched, order-only and customer-only join results per hour."""

    SCHEMA = "hour_start timestamp, match_kind string, results bigint"

    def __init__(self, deployment: Deployment, join: JoinSpec = WINDOW_OUTER):
        super().__init__(
            deployment, join, "match-rate", self.SCHEMA, ["hour_start", "match_kind"]
        )

    def totals(self, results_df: DataFrame) -> DataFrame:
        match_kind_col = match_kind("order_offset", "tier_record_ts").alias(
            "match_kind"
        )
        return results_df.groupBy("hour_start", match_kind_col).agg(
            count("*").alias("results")
        )


def stream_revenue_by_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming enrichment and aggregate its output into a table of hourly revenue per tier."""
    replay = Replay(Dataset(spark, data_dir).logs())
    monitor = RevenueJob(replay.deployment)
    replay.run(TableJoinJob(replay.deployment), monitor)
    return monitor.table.read()


def stream_match_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming outer join and aggregate its output into a table of hourly counts by match kind."""
    replay = Replay(Dataset(spark, data_dir).logs(), clock="record_ts")
    monitor = MatchRateJob(replay.deployment)
    replay.run(
        WindowJoinJob(replay.deployment, WINDOW_OUTER, in_time_order=True), monitor
    )
    return monitor.table.read()
