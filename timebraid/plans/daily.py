"""Incremental joins maintained by a daily batch run over the records that arrived that day.

Late records are never dropped: each run looks back as many days as its records require.
Runs are idempotent and resumable because each write is identified by its run date.
"""

from abc import ABC, abstractmethod
from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, sequence, struct

from timebraid.functions.clock import shift_timestamp, utc_day
from timebraid.functions.shop import tier_or_unknown
from timebraid.model import JOIN_WINDOW, POSITION_COLUMNS
from timebraid.operators.decoding import valid
from timebraid.operators.lookup import look_up
from timebraid.operators.sizing import broadcast_if_small
from timebraid.operators.timeline import closest
from timebraid.operators.window_join import window_join
from timebraid.sources.dataset import Dataset
from timebraid.sources.folder import Folder
from timebraid.sources.logs import Logs, pair_position_columns, build_join_sides
from timebraid.sources.scratch import create_scratch_folder, scratch_scope, stage
from timebraid.sources.tables import AppendTable, VersionedTable


class DailyJob(ABC):
    """Base job that stores decoded records partitioned by arrival and record day, then updates its output."""

    RECORDS = (
        "is_order boolean, log_partition bigint, log_offset bigint, arrival_ts timestamp, "
        "record_ts timestamp, customer_id string, order_id string, tier string, "
        "arrival_day date, record_day date"
    )

    def __init__(self, base_dir: Folder):
        self.records = AppendTable(
            base_dir / "records",
            self.RECORDS,
            partition_by=["arrival_day", "record_day"],
        )

    def catch_up(self, logs: Logs, through: date | None = None) -> None:
        """Process pending arrival days in order, up to and including ``through``. Those days must have ended.

        The logs are read once, starting from the end of the last stored day.
        """
        arrival_ts = col("arrival_ts")
        stored_days = self.records.parts()
        new_records = valid(logs.decoded())
        if stored_days:
            new_records = new_records.where(
                arrival_ts >= _end_of_day(date.fromisoformat(stored_days[-1]))
            )
        if through:
            new_records = new_records.where(arrival_ts < _end_of_day(through))
        partition_columns = {
            "arrival_day": utc_day(arrival_ts),
            "record_day": utc_day("record_ts"),
        }
        self.records.append_parts(new_records.withColumns(partition_columns))

        records = self.records.read()
        for day in map(date.fromisoformat, self.records.parts()):
            if day <= (through or date.max) and not self.is_done(day):
                with scratch_scope():
                    self.update(records.where(col("arrival_day") <= day), day)

    @abstractmethod
    def is_done(self, day: date) -> bool:
        """Return whether the run for ``day`` has completed."""

    @abstractmethod
    def update(self, records: DataFrame, day: date) -> None:
        """Write the output for ``day``, given all records that arrived by the end of that day."""


class DailyWindowJoin(DailyJob):
    """Incremental inner window join that writes each pair on the day its second record arrives."""

    PAIRS = (
        "order_partition bigint, order_offset bigint, customer_partition bigint, "
        "customer_offset bigint, order_id string, tier string, run_day date"
    )

    def __init__(self, base_dir: Folder, within: timedelta = JOIN_WINDOW):
        super().__init__(base_dir)
        self.within = within
        self.pairs = AppendTable(
            base_dir / "pairs", self.PAIRS, partition_by=["run_day"]
        )

    def is_done(self, day: date) -> bool:
        return self.pairs.has(str(day))

    def update(self, records: DataFrame, day: date) -> None:
        is_new = col("arrival_day") == day
        is_order = col("is_order")
        window_days = sequence(
            utc_day(shift_timestamp("record_ts", -self.within)),
            utc_day(shift_timestamp("record_ts", self.within)),
        )
        days_to_scan = [
            row[0]
            for row in records.where(is_new)
            .select(explode(window_days))
            .distinct()
            .collect()
        ]
        candidates = records.where(col("record_day").isin(days_to_scan))

        def join_records(df: DataFrame) -> DataFrame:
            joined = window_join(
                *build_join_sides(df, "record_ts"), "customer_id", self.within
            )
            return joined.select(
                *pair_position_columns(), "order.order_id", "customer.tier"
            )

        new_order_pairs = join_records(candidates.where(is_new | ~is_order))
        old_order_pairs = join_records(
            candidates.where((is_order & ~is_new) | (~is_order & is_new))
        )
        self.pairs.append(new_order_pairs.unionByName(old_order_pairs), str(day))


class DailyEnrichment(DailyJob):
    """Enriches orders with the tier as of their record time, restating them when late tier records arrive."""

    ORDERS = (
        "log_partition bigint, log_offset bigint, order_id string, customer_id string, "
        "record_ts timestamp, record_day date, first_day date, first_tier string, tier string"
    )

    def __init__(self, base_dir: Folder):
        super().__init__(base_dir)
        self.orders = VersionedTable(
            base_dir / "orders", self.ORDERS, key=POSITION_COLUMNS
        )

    def is_done(self, day: date) -> bool:
        return self.orders.last_version >= day.toordinal()

    def update(self, records: DataFrame, day: date) -> None:
        is_new = col("arrival_day") == day
        orders, history = build_join_sides(records, "record_ts")
        min_change_day = (
            history.rows.where(is_new).agg(F.min("record_day")).first()[0] or date.max
        )
        candidate_orders = stage(
            self.orders_to_join(
                records.where(is_new | (col("record_day") >= min_change_day)), day
            )
        )
        customer_ids = broadcast_if_small(
            candidate_orders.select("customer_id").distinct()
        )
        relevant_history = stage(
            history.rows.join(customer_ids, "customer_id", "left_semi")
        )
        latest_tier = closest(struct("tier", is_new.alias("is_new")))
        enriched = look_up(
            orders.with_rows(candidate_orders),
            history.with_rows(relevant_history),
            "customer_id",
            found=latest_tier,
        )
        affected = stage(
            enriched.where(is_new | col("found.is_new")).withColumn(
                "tier", tier_or_unknown("found.tier")
            )
        )

        def filter_restated_orders(df: DataFrame) -> DataFrame:
            positions = broadcast_if_small(
                affected.where(~is_new).select(*POSITION_COLUMNS)
            )
            return df.where(col("record_day") >= min_change_day).join(
                positions, list(POSITION_COLUMNS), "left_semi"
            )

        first_tiers = self.orders.read(only=filter_restated_orders).select(
            *POSITION_COLUMNS, "first_tier"
        )
        updates = affected.join(
            first_tiers, list(POSITION_COLUMNS), "left"
        ).withColumns(
            {
                "first_day": col("arrival_day"),
                "first_tier": coalesce("first_tier", "tier"),
            }
        )
        self.orders.upsert(updates, day.toordinal())

    @staticmethod
    def orders_to_join(records: DataFrame, day: date) -> DataFrame:
        """Return the day's orders, plus earlier arrivals dated at or after a new tier record for their customer."""
        is_new = col("arrival_day") == day
        is_order = col("is_order")
        earliest_changes = (
            records.where(is_new & ~is_order)
            .groupBy("customer_id")
            .agg(F.min("record_ts").alias("since"))
        )
        old_orders = records.where(is_order & ~is_new).join(
            broadcast_if_small(earliest_changes), "customer_id"
        )
        return records.where(is_order & is_new).unionByName(
            old_orders.where("record_ts >= since").drop("since")
        )


def incremental_window_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ten-second join in daily batches, emitting each pair once even if its sides arrive days apart."""
    job = DailyWindowJoin(create_scratch_folder(spark, "daily-pairs"))
    job.catch_up(Dataset(spark, data_dir).logs())
    return job.pairs.read()


def incremental_tier_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich orders in daily batches and flag those restated by late-arriving tier records."""
    job = DailyEnrichment(create_scratch_folder(spark, "daily-orders"))
    job.catch_up(Dataset(spark, data_dir).logs())
    return job.orders.read().select(
        *POSITION_COLUMNS,
        "order_id",
        "first_day",
        "first_tier",
        col("tier").alias("final_tier"),
        (col("tier") != col("first_tier")).alias("restated"),
    )


def _end_of_day(day: date) -> datetime:
    return datetime.combine(day, time(), timezone.utc) + timedelta(days=1)
