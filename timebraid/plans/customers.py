"""Current customer state, tier history, and tier transition statistics."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    countDistinct,
    explode,
    isnotnull,
    isnull,
    lead,
    lit,
    stack,
    struct,
    when,
)

from timebraid.functions.clock import SECOND_US, elapsed_us, utc_day
from timebraid.functions.shop import next_tier
from timebraid.model import CUSTOMERS_TOPIC, LOG_ARRIVAL_ORDER
from timebraid.operators.decoding import valid
from timebraid.operators.latest import keep_latest
from timebraid.operators.timeline import Timeline, closest, count_of
from timebraid.sources.dataset import Dataset
from timebraid.sources.folder import Folder
from timebraid.sources.logs import Logs, Quarantine
from timebraid.sources.scratch import create_scratch_folder, scratch_scope
from timebraid.sources.tables import VersionedTable


class CustomerTable:
    """A persisted customer table whose ``action`` column records each row's outcome in the last merge."""

    SCHEMA = "customer_id string, tier string, updated_ts timestamp, action string"

    def __init__(self, base_dir: Folder):
        self.table = VersionedTable(base_dir / "customers", self.SCHEMA)
        self.quarantine = Quarantine(base_dir / "rejects")

    def load(self, roster: DataFrame) -> None:
        """Overwrite the table with a customer roster."""
        self.table.replace(roster.withColumn("action", lit("kept")))

    def merge(self, logs: Logs, part_name: str) -> None:
        """Upsert each customer's latest log record by arrival order. Rows are never deleted."""
        with scratch_scope():
            records = self.quarantine.screen(
                logs.decoded(), part_name, "tier", "payload_ts"
            )
            latest = keep_latest(records, "customer_id", LOG_ARRIVAL_ORDER).select(
                "customer_id", col("tier").alias("new_tier"), "payload_ts"
            )
            action = (
                when(isnull("action"), "inserted")
                .when(isnull("new_tier"), "kept")
                .when(col("new_tier") == col("tier"), "refreshed")
                .otherwise("updated")
            )
            merged = self.table.read().join(latest, "customer_id", "full")
            self.table.replace(
                merged.select(
                    "customer_id",
                    coalesce("new_tier", "tier").alias("tier"),
                    coalesce("payload_ts", "updated_ts").alias("updated_ts"),
                    action.alias("action"),
                )
            )


def customer_table_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the customer log into a table initialized from the roster."""
    dataset = Dataset(spark, data_dir)
    customers = CustomerTable(create_scratch_folder(spark, "customers"))
    customers.load(dataset.table("customer_roster"))
    customers.merge(dataset.logs(CUSTOMERS_TOPIC), "retained")
    return customers.table.read()


def latest_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's last record by arrival, flagged as stale if another has a later record time."""
    records = valid(Dataset(spark, data_dir).logs(CUSTOMERS_TOPIC).decoded())
    projected = records.select(
        "customer_id", "tier", "payload_ts", "record_ts", *LOG_ARRIVAL_ORDER
    )
    latest_by_record_ts = F.max(struct("record_ts", *LOG_ARRIVAL_ORDER, "tier"))
    return keep_latest(
        projected, "customer_id", LOG_ARRIVAL_ORDER, newest=latest_by_record_ts
    ).select(
        "customer_id",
        "tier",
        col("payload_ts").alias("customer_ts"),
        "record_ts",
        col("newest.tier").alias("newest_tier"),
        (col("newest.record_ts") > col("record_ts")).alias("stale"),
    )


def tier_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build versioned validity periods (SCD Type 2) from tier changes, for point-in-time lookups."""
    deduplicated = keep_latest(
        get_customer_changes(Dataset(spark, data_dir)),
        ["customer_id", "changed_ts"],
        ["change_seq"],
    )
    periods = (
        Timeline.of(deduplicated, ["customer_id"], ["changed_ts"])
        .with_running(previous=closest("tier").before())
        .where(~col("tier").eqNullSafe(col("previous")))
        .with_running(version=count_of(), valid_to=closest("changed_ts").after())
        .rows.select(
            "customer_id",
            "version",
            "tier",
            col("changed_ts").alias("valid_from"),
            "valid_to",
        )
    )
    return (create_scratch_folder(spark, "tier-history") / "periods").write(periods)


def tier_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the customers in each tier at the end of every day on which a tier changed.

    Uses a running sum of tier entries (+1) and exits (-1) to avoid generating a row per customer
    per day. Each window partition holds at most one row per calendar day.
    """
    changes = get_customer_changes(Dataset(spark, data_dir)).withColumn(
        "day", utc_day("changed_ts")
    )
    daily_tiers = keep_latest(
        changes, ["customer_id", "day"], ["changed_ts", "change_seq"]
    )
    periods = daily_tiers.withColumn(
        "until", lead("day").over(Window.partitionBy("customer_id").orderBy("day"))
    )
    deltas = periods.select(
        "tier", stack(lit(2), "day", lit(1), "until", lit(-1)).alias("since", "move")
    )
    net_deltas = (
        deltas.where(isnotnull("since"))
        .groupBy("tier", "since")
        .agg(F.sum("move").alias("net"))
    )

    tier_window = Window.partitionBy("tier").orderBy("since")
    tier_counts = net_deltas.select(
        "tier",
        "since",
        lead("since").over(tier_window).alias("until"),
        F.sum("net").over(tier_window).alias("customers"),
    ).withColumn(
        "days", changes.select("day").distinct().agg(collect_list("day")).scalar()
    )
    days_in_period = F.filter(
        "days",
        lambda day: (day >= col("since")) & (isnull("until") | (day < col("until"))),
    )
    return tier_counts.where(col("customers") > 0).select(
        explode(days_in_period).alias("day"), "tier", "customers"
    )


def tier_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tier transitions, with the mean time between changes and whether they follow the tier rotation."""
    return (
        with_next_tier_change(get_customer_changes(Dataset(spark, data_dir)))
        .where(isnotnull("to_tier"))
        .groupBy("from_tier", "to_tier")
        .agg(
            count("*").alias("moves"),
            countDistinct("customer_id").alias("customers"),
            (avg("gap_us") / SECOND_US).alias("mean_gap_s"),
        )
        .withColumn("follows_rotation", col("to_tier") == next_tier(col("from_tier")))
    )


def get_customer_changes(dataset: Dataset) -> DataFrame:
    """Return the deduplicated outbox changes that have both a customer ID and a tier."""
    return dataset.tier_changes().matchable(["customer_id"])


def with_next_tier_change(changes: DataFrame) -> DataFrame:
    """Pair each change with the customer's next one; ``to_tier`` and ``gap_us`` are null for the last."""
    timeline = Timeline.of(changes, ["customer_id"], ["changed_ts", "change_seq"])
    return timeline.with_running(
        next=closest(struct("tier", "changed_ts")).after()
    ).rows.select(
        "customer_id",
        col("tier").alias("from_tier"),
        col("next.tier").alias("to_tier"),
        elapsed_us("changed_ts", "next.changed_ts").alias("gap_us"),
    )
