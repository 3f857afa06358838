"""Sales reports by customer tier as of order time."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    countDistinct,
    desc,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    row_number,
    when,
    xxhash64,
)

from timebraid.functions.clock import floor_to, to_micros, utc_day
from timebraid.functions.shop import finite_or_null, revenue, tier_or_unknown
from timebraid.operators.latest import keep_latest
from timebraid.operators.lookup import look_up
from timebraid.operators.side import Side
from timebraid.operators.timeline import count_of, sum_of
from timebraid.plans.enrichment import enrich_orders_with_tier
from timebraid.sources.dataset import Dataset

# HyperLogLog sketches with 2^15 registers have a standard error of about 0.6%.
SKETCH_LG_CONFIG_K = 15


def revenue_by_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily orders, buyers and revenue by tier."""
    return (
        _load_sales(Dataset(spark, data_dir), "amount")
        .groupBy("day", "tier")
        .agg(
            F.count("*").alias("orders"),
            countDistinct("customer_id").alias("buyers"),
            revenue("amount").alias("revenue"),
            avg(finite_or_null("amount")).alias("mean_amount"),
        )
    )


def top_products_by_tier(
    spark: SparkSession, data_dir: str, top_n: int = 10
) -> DataFrame:
    """Return each tier's ``top_n`` products, ranked by order count."""
    products = (
        _load_sales(Dataset(spark, data_dir), "product_id", "amount")
        .where(isnotnull("product_id"))
        .groupBy("tier", "product_id")
        .agg(F.count("*").alias("orders"), revenue("amount").alias("revenue"))
    )
    # Spark applies the limit in every task before the shuffle, so no task has to process an entire tier.
    rank = row_number().over(
        Window.partitionBy("tier").orderBy(desc("orders"), "product_id")
    )
    ranked = products.select(
        "tier", rank.alias("product_rank"), "product_id", "orders", "revenue"
    )
    return ranked.where(col("product_rank") <= top_n)


def approx_buyers_by_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and cumulative distinct buyers per tier by merging daily HyperLogLog sketches."""
    # Hash the ids first because the sketch ignores empty strings, which are valid customer ids here.
    sketch = hll_sketch_agg(xxhash64("customer_id"), SKETCH_LG_CONFIG_K)
    daily = (
        _load_sales(Dataset(spark, data_dir))
        .where(isnotnull("customer_id"))
        .groupBy("day", "tier")
        .agg(F.count("*").alias("orders"), sketch.alias("buyers"))
    )
    cumulative_sketch = hll_union_agg("buyers").over(
        Window.partitionBy("tier").orderBy("day")
    )
    return daily.select(
        "day",
        "tier",
        "orders",
        hll_sketch_estimate("buyers").alias("est_buyers"),
        hll_sketch_estimate(cumulative_sketch).alias("est_buyers_to_date"),
    )


def snapshot_join_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the orders and revenue that change tier when joined to the latest customer snapshot."""
    dataset = Dataset(spark, data_dir)
    per_customer = (
        _load_sales(dataset, "amount")
        .groupBy("customer_id", col("tier").alias("tier_then"))
        .agg(F.count("*").alias("orders"), revenue("amount").alias("revenue"))
    )
    latest_tiers = keep_latest(
        dataset.tier_changes().rows, "customer_id", ["changed_ts", "change_seq"]
    )
    return (
        per_customer.join(latest_tiers, "customer_id", "left")
        .groupBy("tier_then", tier_or_unknown("tier").alias("tier_now"))
        .agg(F.sum("orders").alias("orders"), F.sum("revenue").alias("revenue"))
    )


def spend_around_tier_change(
    spark: SparkSession, data_dir: str, period: timedelta = timedelta(hours=24)
) -> DataFrame:
    """Compare a customer's order count and spend in the ``period`` before and after each tier change.

    Time is bucketed by ``period``, so each interval covers the end of one bucket and the start of the
    next. Each change probes three consecutive buckets at the same offset, aggregating the orders before
    and after that offset. This shuffles each order only once and avoids subtracting cumulative sums,
    where a very large amount outside the interval could cause a loss of precision.
    """
    dataset = Dataset(spark, data_dir)
    period_us = to_micros(period)
    orders = dataset.orders("amount")
    changes = dataset.tier_changes()
    shift = col("shift")
    # An order at an interval's first microsecond sorts after the probe; one at its last sorts before it.
    probes = (
        changes.matchable(["customer_id"])
        .withColumn("shift", explode(lit([-1, 0, 1])))
        .withColumn(
            "day",
            floor_to(changes.time_us, period_us) + shift.cast("bigint") * period_us,
        )
        .withColumn(
            "at",
            changes.time_us
            + shift.cast("bigint") * period_us
            - (shift < 1).cast("int"),
        )
    )
    count = count_of()
    spend = sum_of(finite_or_null("amount"))
    partial_aggregates = look_up(
        Side(probes.drop("changed_ts"), "probe", "at", changes.sequence),
        orders.with_rows(
            orders.rows.withColumn("day", floor_to(orders.time_us, period_us))
        ),
        ["customer_id", "day"],
        orders_behind=count,
        orders_ahead=count.after(),
        spend_behind=spend,
        spend_ahead=spend.after(),
    )

    def sum_over_interval(metric: str, label: str, start_shift: int) -> Column:
        after_probe = col(f"{metric}_ahead")
        before_probe = col(f"{metric}_behind")
        subtotal = when(shift == start_shift, after_probe).when(
            shift == start_shift + 1, before_probe
        )
        return coalesce(F.sum(subtotal), lit(0)).alias(f"{metric}_{label}")

    return partial_aggregates.groupBy("change_seq", "customer_id", "tier").agg(
        *(
            sum_over_interval(metric, *interval)
            for metric in ("orders", "spend")
            for interval in (("before", -1), ("after", 0))
        )
    )


def _load_sales(dataset: Dataset, *payload_columns: str) -> DataFrame:
    return enrich_orders_with_tier(dataset, *payload_columns).withColumns(
        {"tier": tier_or_unknown("tier"), "day": utc_day("created_ts")}
    )
