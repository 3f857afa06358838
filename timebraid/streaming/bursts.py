"""Streaming aggregation of each customer's order bursts, in windows anchored at their first order."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    inline,
    isnotnull,
    lit,
    stack,
    struct,
    unix_micros,
)

from timebraid.functions.clock import shift_timestamp
from timebraid.model import LOG_ARRIVAL_ORDER, NO_GRACE, ORDERS_TOPIC
from timebraid.operators.anchored import anchored_windows
from timebraid.operators.sizing import broadcast_if_small
from timebraid.session import run_concurrently
from timebraid.sources.dataset import Dataset
from timebraid.sources.logs import union
from timebraid.sources.scratch import stage
from timebraid.sources.tables import AppendTable
from timebraid.streaming.job import Deployment, OrderedRecordJob, batch_part_name
from timebraid.streaming.keyed_state import KeyedState
from timebraid.streaming.replay import Replay

_SUMMARY_SCHEMA = (
    "anchor_ts timestamp, orders bigint, last_ts timestamp, total_amount double"
)


class BurstsJob(OrderedRecordJob):
    """Appends exactly one row per anchored window to a table when the window closes.

    A customer's stream time advances only with their own orders. The state holds each customer's
    open windows, at most ``grace / size + 2``. These are flushed when the job finishes.
    """

    inputs = (ORDERS_TOPIC,)
    columns = ("amount",)
    SCHEMA = f"customer_id string, {_SUMMARY_SCHEMA}"
    STATE = f"customer_id string, windows array<struct<{_SUMMARY_SCHEMA}>>"

    def __init__(
        self,
        deployment: Deployment,
        name: str = "order-bursts",
        size: timedelta = timedelta(seconds=5),
        grace: timedelta = NO_GRACE,
    ):
        super().__init__(deployment, name)
        self.size, self.grace = size, grace
        self.table = AppendTable(self.home / "table", self.SCHEMA)
        self.state = KeyedState(self.home / "open", self.STATE)

    def process(self, records_df: DataFrame, batch_id: int) -> None:
        orders_df = union(
            [
                records_df.withColumn("orders", lit(1)),
                self._reopened(records_df, batch_id),
            ]
        )
        anchored_df = anchored_windows(
            orders_df,
            "customer_id",
            "record_ts",
            LOG_ARRIVAL_ORDER,
            self.size,
            self.grace,
        )
        windows_df = stage(
            anchored_df.where(isnotnull("anchor_ts"))
            .groupBy("customer_id", "anchor_ts")
            .agg(
                F.sum("orders").alias("orders"),
                F.max("record_ts").alias("last_ts"),
                F.sum("amount").alias("total_amount"),
            )
        )
        stream_times_df = windows_df.groupBy("customer_id").agg(
            F.max("last_ts").alias("stream_ts")
        )
        joined_df = windows_df.join(broadcast_if_small(stream_times_df), "customer_id")
        is_open = col("stream_ts") <= shift_timestamp(
            "anchor_ts", self.size + self.grace
        )
        summaries = collect_list(struct(*windows_df.drop("customer_id").columns)).alias(
            "windows"
        )
        run_concurrently(
            self.spark,
            lambda: self.table.append(
                joined_df.where(~is_open), batch_part_name(batch_id)
            ),
            lambda: self.state.put(
                joined_df.where(is_open).groupBy("customer_id").agg(summaries), batch_id
            ),
        )

    def release(self) -> None:
        batch_id = self.next_batch_id
        with self.state_open():
            state_df = self.state.everything(batch_id)
        self.table.append(
            state_df.select("customer_id", inline("windows")), batch_part_name(batch_id)
        )

    def _reopened(self, records_df: DataFrame, batch_id: int) -> DataFrame:
        """Return two synthetic rows per open window to restore it and its stream time; they sort before new records."""
        state_df = self.state.get(records_df, batch_id)
        first_and_last = stack(
            lit(2),
            "anchor_ts",
            "orders",
            "total_amount",
            "last_ts",
            lit(0).cast("bigint"),
            lit(0.0),
        )
        return (
            state_df.select("customer_id", inline("windows"))
            .select(
                "customer_id", first_and_last.alias("record_ts", "orders", "amount")
            )
            .withColumn("log_offset", unix_micros("record_ts"))
        )


def stream_anchored_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the order log into a table of each customer's five-second order bursts."""
    replay = Replay(Dataset(spark, data_dir).logs(ORDERS_TOPIC))
    job = BurstsJob(replay.deployment)
    replay.run(job)
    return job.table.read()
