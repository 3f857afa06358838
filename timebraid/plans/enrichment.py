"""Enrich typed orders with a tier, using window joins on tier changes or as-of joins on the customer table."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnull,
    lit,
    struct,
    when,
    xxhash64,
)

from timebraid.functions.clock import MIN_TIMESTAMP_US, elapsed_us, to_micros
from timebraid.functions.shop import match_kind, tier_or_unknown
from timebraid.model import JOIN_WINDOW
from timebraid.operators.latest import keep_latest
from timebraid.operators.lookup import (
    look_up,
    nearest_join,
    table_join,
    window_aggregate,
)
from timebraid.operators.side import Side
from timebraid.operators.timeline import closest, sum_of
from timebraid.operators.window_join import window_join
from timebraid.sources.dataset import Dataset
from timebraid.sources.scratch import stage


def window_join_inner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join orders to their customer's tier changes up to ten seconds before or after."""
    return _select_enriched_columns(
        window_join(
            *_load_orders_and_changes(spark, data_dir), "customer_id", how="inner"
        )
    )


def window_join_left(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join orders to tier changes within ten seconds; unmatched orders get the Unknown tier."""
    return _select_enriched_columns(
        window_join(
            *_load_orders_and_changes(spark, data_dir), "customer_id", how="left"
        )
    )


def window_join_outer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer join orders and tier changes within ten seconds, returning both records as structs."""
    joined = window_join(
        *_load_orders_and_changes(spark, data_dir), "customer_id", how="outer"
    )
    return joined.select(
        "order.order_seq",
        "change.change_seq",
        match_kind("order", "change").alias("match_kind"),
        coalesce("order.customer_id", "change.customer_id").alias("customer_id"),
        coalesce("order.created_ts", "change.changed_ts").alias("event_ts"),
        col("order").dropFields("order_seq").alias("order_record"),
        col("change").dropFields("change_seq").alias("customer_record"),
    )


def window_join_nearest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each order to only the nearest tier change within ten seconds, to avoid double-counting orders."""
    dataset = Dataset(spark, data_dir)
    return nearest_join(
        dataset.orders(), dataset.tier_changes(), "customer_id", JOIN_WINDOW
    ).select(
        "order.order_seq",
        "change.change_seq",
        _customer_tier(),
        elapsed_us("order.created_ts", "change.changed_ts").alias("distance_us"),
    )


def table_join_inner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each order to its customer's tier as of the order time, dropping unmatched orders."""
    return _select_enriched_columns(
        table_join(
            *_load_orders_and_changes(spark, data_dir), "customer_id", how="inner"
        )
    )


def table_join_left(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each order to its customer's tier as of the order time, defaulting to Unknown."""
    return _select_enriched_columns(
        table_join(
            *_load_orders_and_changes(spark, data_dir), "customer_id", how="left"
        )
    )


def table_join_with_expiry(
    spark: SparkSession, data_dir: str, max_age: timedelta = timedelta(hours=24)
) -> DataFrame:
    """Return each order's as-of tier and its age, treating tiers older than ``max_age`` as Unknown."""
    dataset = Dataset(spark, data_dir)
    age_us = elapsed_us("change.changed_ts", "order.created_ts")
    is_fresh = age_us <= to_micros(max_age)
    return table_join(
        dataset.orders(), dataset.tier_changes(), "customer_id", how="left"
    ).select(
        "order.order_seq",
        tier_or_unknown(when(is_fresh, col("change.tier"))).alias("customer_tier"),
        when(is_fresh, "fresh")
        .when(~is_fresh, "expired")
        .otherwise("none")
        .alias("status"),
        age_us.alias("tier_age_us"),
    )


def repair_unknown_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify orders unmatched by the table join and backfill the customer's first tier, if any."""
    dataset = Dataset(spark, data_dir)
    changes = dataset.tier_changes()
    with_sort_key = changes.rows.withColumn("earliness", -changes.time_us)
    first_changes = keep_latest(
        with_sort_key, "customer_id", ["earliness", "change_seq"]
    )
    # Backdate each customer's first change to the minimum timestamp so that it matches all their orders.
    backdated = Side(
        first_changes.withColumn("since", lit(MIN_TIMESTAMP_US)), "first", "since"
    )
    enriched = look_up(
        dataset.orders(),
        backdated,
        "customer_id",
        first=closest(struct("tier", "changed_ts")),
    )
    reason = (
        when(isnull("customer_id"), "no_customer_id")
        .when(isnull("first"), "never_known")
        .otherwise("known_later")
    )
    return enriched.where(
        isnull("first") | (col("created_ts") < col("first.changed_ts"))
    ).select(
        "order_seq",
        "customer_id",
        reason.alias("reason"),
        tier_or_unknown("first.tier").alias("repaired_tier"),
        elapsed_us("created_ts", "first.changed_ts").alias("wait_us"),
    )


def events_temporal_joins(
    spark: SparkSession, data_dir: str, within: timedelta = timedelta(hours=10)
) -> DataFrame:
    """Enrich each purchase event with the user's as-of signup and the signup count in the surrounding window."""
    events = Dataset(spark, data_dir).table("events")
    # Duplicate purchases are preserved, so only their file path and row index can distribute them across tasks.
    position_hash = xxhash64("_metadata.file_path", "_metadata.row_index").alias(
        "place"
    )
    purchases = events.where(col("event_type") == "purchase").select(
        "event_id", "user_id", "ts", position_hash
    )
    signups_by_ts = (
        events.where(col("event_type") == "signup")
        .groupBy("user_id", col("ts").alias("signup_ts"))
        .agg(F.max("event_id").alias("signup_id"), count("*").alias("signups"))
    )
    signup_side = Side(signups_by_ts, "signup", "signup_ts")
    purchase_side = Side(purchases, "purchase", "ts", ["place"])

    enriched = look_up(
        purchase_side,
        signup_side,
        "user_id",
        signup_id=closest("signup_id"),
        signup_ts=closest("signup_ts"),
    )
    with_signup_counts = window_aggregate(
        purchase_side.with_rows(stage(enriched)),
        signup_side,
        "user_id",
        -within,
        within,
        signups_near=sum_of("signups"),
    )
    return with_signup_counts.drop("place").fillna(0, "signups_near")


def enrich_orders_with_tier(dataset: Dataset, *payload_columns: str) -> DataFrame:
    """Return each outbox order with its ``tier`` as of the order time, or null if there was none yet."""
    return look_up(
        dataset.orders(*payload_columns),
        dataset.tier_changes(),
        "customer_id",
        tier=closest("tier"),
    )


def _load_orders_and_changes(spark: SparkSession, data_dir: str) -> tuple[Side, Side]:
    dataset = Dataset(spark, data_dir)
    return dataset.orders("product_id", "amount"), dataset.tier_changes()


def _customer_tier() -> Column:
    return tier_or_unknown("change.tier").alias("customer_tier")


def _select_enriched_columns(joined: DataFrame) -> DataFrame:
    return joined.select(
        "order.order_seq",
        "change.change_seq",
        "order.customer_id",
        _customer_tier(),
        "order.product_id",
        "order.amount",
        "order.created_ts",
    )
