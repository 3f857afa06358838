"""Streaming window joins with per-record late data detection.

A watermark advances only between micro-batches, so the records it drops depend on batch boundaries.
These joins instead compare each record with the stream time at its arrival, so results are identical
in a live run, after a restart and in a replay with any batch size.
"""

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    isnotnull,
    lit,
    timestamp_micros,
    unix_micros,
    when,
)

from timebraid.functions.clock import to_micros, shift_timestamp
from timebraid.functions.shop import match_kind
from timebraid.joins import WINDOW_INNER, WINDOW_LEFT, WINDOW_OUTER, JoinSpec
from timebraid.model import ARRIVAL_ORDER, JOIN_WINDOW, NO_GRACE
from timebraid.operators.stream_time import is_late, with_stream_time
from timebraid.operators.window_join import window_join
from timebraid.session import run_concurrently
from timebraid.sources.dataset import Dataset
from timebraid.sources.logs import RECORD_SCHEMA, build_join_sides
from timebraid.sources.scratch import stage_with_metrics
from timebraid.sources.tables import AppendTable, VersionedTable
from timebraid.streaming.job import Deployment, batch_part_name
from timebraid.streaming.join_job import JoinJob
from timebraid.streaming.replay import Replay


class WindowJoinJob(JoinJob):
    """Joins orders and customer records that are at most ``within`` apart in record time.

    A record is routed to the ``late`` table if stream time is more than ``within + grace`` past it
    on arrival. A match is emitted as soon as its second record arrives. A record's window closes once
    no on-time match can arrive; the record is then evicted from the buffer, and emitted if it never matched.
    """

    def __init__(
        self,
        deployment: Deployment,
        join: JoinSpec,
        within: timedelta = JOIN_WINDOW,
        grace: timedelta = NO_GRACE,
        in_time_order: bool = False,
    ):
        super().__init__(deployment, join, in_time_order)
        self.within, self.grace = within, grace
        self.open_for = 2 * within + grace
        # Records whose window is still open. ``settled`` flags those that matched an already evicted record.
        self.buffer = VersionedTable(
            self.home / "buffer", f"{RECORD_SCHEMA}, settled boolean"
        )
        self.late = AppendTable(self.home / "late", RECORD_SCHEMA)

    def process(self, records: DataFrame, batch_id: int) -> None:
        flagged, metrics = self._vetted(records, batch_id)
        on_time = flagged.where(~col("late")).drop("late")
        actions = [
            lambda: self._emit_news(
                on_time, _behind(metrics["stream_us"], self.open_for), batch_id
            ),
            lambda: self.buffer.replace(
                self._still_open(on_time, metrics["stream_us"]), batch_id
            ),
        ]
        if metrics["late"]:
            actions.append(
                lambda: self.late.append(
                    flagged.where("late"), batch_part_name(batch_id)
                )
            )
        run_concurrently(self.spark, *actions)

    def release(self) -> None:
        if self.join.how != "inner":
            buffered = self.buffer.read().withColumn("is_new", lit(False))
            self._emit_news(buffered, lit(True), self.next_batch_id)

    def _vetted(self, records: DataFrame, batch_id: int) -> tuple[DataFrame, dict]:
        """Return new and buffered records with a ``late`` flag, plus metrics: ``stream_us`` and the ``late`` count."""
        buffered = self.buffer.read(before=batch_id).withColumn("is_new", lit(False))
        combined = records.withColumns(
            {"settled": lit(False), "is_new": lit(True)}
        ).unionByName(buffered)
        columns = [
            *combined.columns,
            (col("is_new") & is_late(self.within, self.grace)).alias("late"),
        ]
        latest_us = F.max(unix_micros("record_ts"))
        late_count = count_if("late")

        # The record that last advanced stream time is always still buffered, so the buffer restores stream time.
        if self.clock == "arrival_ts":
            timestamped = with_stream_time(
                combined, "record_ts", ["is_new", *ARRIVAL_ORDER]
            )
            return stage_with_metrics(
                timestamped.select(*columns), stream_us=latest_us, late=late_count
            )
        start = timestamp_micros(lit(buffered.agg(latest_us).first()[0]).cast("bigint"))
        flagged = with_stream_time(
            combined, "record_ts", ["record_ts", *ARRIVAL_ORDER], start=start
        ).select(*columns)
        # Skip staging: the input is already staged and there is no sort to avoid recomputing.
        return (
            flagged,
            flagged.agg(latest_us.alias("stream_us"), late_count.alias("late"))
            .first()
            .asDict(),
        )

    def _emit_news(self, on_time: DataFrame, is_expired: Column, batch_id: int) -> None:
        """Emit matches that include a new record, and expired records that never matched."""
        records = on_time.withColumn("owed", is_expired & ~col("settled"))
        joined = window_join(
            *build_join_sides(records, "record_ts"),
            "customer_id",
            self.within,
            self.join.how,
        )
        is_match = isnotnull("order") & isnotnull("customer")
        is_new_match = when(is_match, col("order.is_new") | col("customer.is_new"))
        self.emit(
            joined.where(coalesce(is_new_match, "order.owed", "customer.owed")),
            batch_id,
        )

    def _still_open(self, on_time: DataFrame, stream_us: int | None) -> DataFrame:
        is_expired = _behind(stream_us, self.open_for)
        if self.join.how == "inner":
            return on_time.where(~is_expired)
        expired_match_bounds = (
            on_time.where(is_expired & ~_behind(stream_us, self.open_for + self.within))
            .groupBy("customer_id", (~col("is_order")).alias("is_order"))
            .agg(shift_timestamp(F.max("record_ts"), self.within).alias("reach"))
        )
        has_expired_match = coalesce(col("record_ts") <= col("reach"), lit(False))
        open_records = on_time.where(~is_expired).join(
            expired_match_bounds, ["customer_id", "is_order"], "left"
        )
        return open_records.withColumn("settled", col("settled") | has_expired_match)


def stream_window_join_inner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream both logs through the ten-second inner join and decode its output log."""
    return _replay_window_join(spark, data_dir, WINDOW_INNER)


def stream_window_join_left(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream both logs through the ten-second left join, keeping unmatched orders as Unknown."""
    return _replay_window_join(spark, data_dir, WINDOW_LEFT)


def stream_window_join_outer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream both logs through the ten-second full outer join, keeping unmatched records from both sides."""
    return _replay_window_join(spark, data_dir, WINDOW_OUTER)


def stream_resume(
    spark: SparkSession,
    data_dir: str,
    stop_at: datetime = datetime(2024, 1, 4, tzinfo=timezone.utc),
) -> DataFrame:
    """Stop the outer join midway, restart it under the same name, and label each row with the run that wrote it."""
    replay = Replay(Dataset(spark, data_dir).logs(), clock="record_ts", cuts=[stop_at])
    last_batch_ids = []
    for _ in replay.deliver():
        job = WindowJoinJob(replay.deployment, WINDOW_OUTER, in_time_order=True)
        job.catch_up()
        last_batch_ids.append(job.buffer.last_version)
    job.finish()
    return job.output.read().select(
        "order_partition",
        "order_offset",
        "customer_partition",
        "customer_offset",
        col("msg_key").alias("customer_id"),
        match_kind("order_offset", "customer_offset").alias("match_kind"),
        when(col("batch_id") <= last_batch_ids[0], 1).otherwise(2).alias("run_no"),
    )


def _replay_window_join(
    spark: SparkSession, data_dir: str, join: JoinSpec
) -> DataFrame:
    replay = Replay(Dataset(spark, data_dir).logs())
    job = WindowJoinJob(replay.deployment, join)
    replay.run(job)
    return job.results("msg_key")


def _behind(stream_us: int | None, max_lag: timedelta) -> Column:
    """Return whether a record lags stream time by more than ``max_lag``; false until the first record arrives."""
    if stream_us is None:
        return lit(False)
    return col("record_ts") < timestamp_micros(lit(stream_us - to_micros(max_lag)))
