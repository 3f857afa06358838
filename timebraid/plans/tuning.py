"""Reports for choosing a join window and sizing a deployment.

Only ``result_gaps``, which returns one row per pair, materializes the joined pairs.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    inline,
    isnotnull,
    lit,
    spark_partition_id,
    stack,
    timestamp_micros,
    unix_micros,
    when,
)

from timebraid.functions.clock import elapsed_us, to_micros, utc_day, utc_hour
from timebraid.functions.shop import revenue
from timebraid.model import JOIN_WINDOW, POSITION_COLUMNS
from timebraid.operators.lookup import window_aggregate
from timebraid.operators.match_counts import Trial, match_counts
from timebraid.operators.side import Side
from timebraid.operators.timeline import (
    RunningAggregate,
    Timeline,
    count_of,
    max_of,
    min_of,
    sum_of,
)
from timebraid.operators.window_join import window_join
from timebraid.plans.enrichment import enrich_orders_with_tier
from timebraid.sources.dataset import Dataset
from timebraid.sources.scratch import stage

SWEEP_SECONDS = (1, 5, 10, 60, 3_600, 36_000)

# A sketch of MAX_TRACKED_KEYS items has a count error below 0.1% of the rows. A 0.375% threshold
# therefore reports every key with at least 0.5% and none below 0.25%, and at most 400 keys qualify.
HOT_KEY_MIN_SHARE = 0.00375
MAX_TRACKED_KEYS = 3_000
MAX_REPORTED_KEYS = 400
SKETCH_GROUPS = 256


def window_size_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare match rates and output size for windows from one second to ten hours."""
    dataset = Dataset(spark, data_dir)
    trials = [Trial(timedelta(seconds=seconds)) for seconds in SWEEP_SECONDS]
    return match_counts(
        dataset.orders(), dataset.tier_changes(), "customer_id", trials
    ).select(
        lit(list(SWEEP_SECONDS))[col("trial")].alias("window_s"),
        "pairs",
        col("matched_left").alias("matched_orders"),
        col("matched_right").alias("matched_changes"),
        col("unmatched_left").alias("unmatched_orders"),
        col("unmatched_right").alias("unmatched_changes"),
    )


def window_join_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the window join's fan-out, orders with conflicting tiers, and overstated revenue."""
    dataset = Dataset(spark, data_dir)
    orders = _aggregate_window_matches(
        dataset.orders("amount"),
        dataset.tier_changes(),
        matches=count_of(),
        least=min_of("tier"),
        greatest=max_of("tier"),
    )
    match_count = col("matches")
    return (
        orders.fillna(0, "matches")
        .groupBy("matches")
        .agg(
            count("*").alias("orders"),
            count_if(col("least") != col("greatest")).alias("conflicting_orders"),
            revenue("amount").alias("revenue"),
        )
        .withColumn(
            "overstated_revenue",
            when(match_count > 1, col("revenue") * (match_count - 1)).otherwise(0.0),
        )
    )


def window_vs_table_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the tiers that the window join and the table join assign to the same orders, per day."""
    dataset = Dataset(spark, data_dir)
    orders = dataset.orders().with_rows(stage(enrich_orders_with_tier(dataset)))
    comparison = _aggregate_window_matches(
        orders, dataset.tier_changes(), least=min_of("tier"), greatest=max_of("tier")
    )
    table_tier = col("tier")
    min_window_tier = col("least")
    outcome = (
        when(table_tier.isNull() & min_window_tier.isNull(), "neither")
        .when(min_window_tier.isNull(), "table_only")
        .when(table_tier.isNull(), "window_only")
        .when(
            (min_window_tier == table_tier) & (col("greatest") == table_tier), "agree"
        )
        .otherwise("differ")
    )
    return comparison.groupBy(
        utc_day("created_ts").alias("day"), outcome.alias("outcome")
    ).agg(count("*").alias("orders"))


def match_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group window matches into connected components (episodes), counting each order's amount once.

    An order matches a contiguous interval of its customer's changes, and two orders are linked if
    and only if their intervals overlap. Merging overlapping intervals therefore yields the episodes
    in one pass, without an iterative graph algorithm.
    """
    dataset = Dataset(spark, data_dir)
    changes = dataset.tier_changes()
    orders = _aggregate_window_matches(
        dataset.orders("amount"),
        changes,
        pairs=count_of(),
        at=min_of("changed_ts"),
        to=max_of("changed_ts"),
    )
    intervals = stage(
        orders.where(isnotnull("pairs")).withColumnsRenamed(
            {"order_seq": "seq", "created_ts": "ts"}
        )
    )
    change_events = changes.matchable(["customer_id"]).select(
        "customer_id", "change_seq", "changed_ts", "changed_ts"
    )
    events = intervals.withColumn("is_change", lit(False)).unionByName(
        change_events.toDF("customer_id", "seq", "ts", "at").withColumn(
            "is_change", lit(True)
        ),
        allowMissingColumns=True,
    )
    is_order = ~col("is_change")
    is_covered = coalesce(col("covered_to") >= col("at"), lit(False))
    episode_events = (
        Timeline.of(events, ["customer_id"], ["at", "is_change", "seq"])
        .with_running(covered_to=max_of("to").before())
        .where(is_covered | is_order)
        .with_running(episode=max_of(when(~is_covered, col("at"))))
    )
    return (
        episode_events.rows.groupBy("customer_id", "episode")
        .agg(
            F.min(when(is_order, col("seq"))).alias("episode_id"),
            count_if(is_order).alias("orders"),
            count_if(~is_order).alias("changes"),
            F.sum("pairs").alias("pairs"),
            F.min("ts").alias("start_ts"),
            F.max("ts").alias("end_ts"),
            revenue("amount").alias("revenue"),
        )
        .select(
            "episode_id",
            "customer_id",
            "orders",
            "changes",
            "pairs",
            "start_ts",
            "end_ts",
            "revenue",
        )
    )


def result_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the event-time gap between a customer's consecutive window join results."""
    dataset = Dataset(spark, data_dir)
    results = window_join(
        dataset.orders(), dataset.tier_changes(), "customer_id"
    ).select(
        "order.order_seq",
        "change.change_seq",
        "order.customer_id",
        greatest("order.created_ts", "change.changed_ts").alias("result_ts"),
    )
    timeline = Timeline.of(
        stage(results), ["customer_id"], ["result_ts", "order_seq", "change_seq"]
    )
    with_previous_ts = timeline.with_running(previous=max_of("result_ts").before()).rows
    return with_previous_ts.select(
        *results.columns, elapsed_us("previous", "result_ts").alias("gap_us")
    )


def join_buffer_peaks(
    spark: SparkSession, data_dir: str, retention: timedelta = 2 * JOIN_WINDOW
) -> DataFrame:
    """Report the hourly peak record count in a sliding ``retention`` window, overall and for any one customer."""
    entry_us = unix_micros("record_ts")
    entry_and_eviction = stack(
        lit(2), entry_us, lit(1), entry_us + to_micros(retention) + 1, lit(-1)
    )
    records = Dataset(spark, data_dir).logs().records()
    deltas = records.select(
        "customer_id",
        F.hash(*POSITION_COLUMNS).alias("tie"),
        entry_and_eviction.alias("at", "move"),
    )

    def compute_buffer_sizes(output_column: str, *keys: str) -> DataFrame:
        # Evictions sort before entries, so the last entry at each timestamp has the actual buffer size.
        running_totals = Timeline.of(deltas, keys, ["at", "move", "tie"]).with_running(
            **{output_column: sum_of("move")}
        )
        hour = utc_hour(timestamp_micros("at")).alias("hour_start")
        return running_totals.rows.where(col("move") > 0).select(hour, output_column)

    return (
        compute_buffer_sizes("load")
        .unionByName(
            compute_buffer_sizes("customer_load", "customer_id"),
            allowMissingColumns=True,
        )
        .groupBy("hour_start")
        .agg(
            count("load").alias("records"),
            F.max("load").alias("peak_load"),
            F.max("customer_load").alias("peak_customer_load"),
        )
    )


def approx_hot_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect hot customer keys that could skew a join, in one pass that shuffles only sketches."""
    orders = (
        Dataset(spark, data_dir).table("order_outbox").where(isnotnull("customer_id"))
    )
    max_tracked = lit(MAX_TRACKED_KEYS)
    # Each task builds one sketch. Merge them in groups first, so that no single task merges them all.
    sketches = (
        orders.withColumn("group", spark_partition_id() % SKETCH_GROUPS)
        .groupBy("group")
        .agg(
            call_function("approx_top_k_accumulate", "customer_id", max_tracked).alias(
                "sketch"
            ),
            count("*").alias("rows"),
        )
    )
    # Without a grouping key, a task with no input would emit an empty sketch, which Spark cannot serialize.
    merged = sketches.groupBy(lit("all")).agg(
        call_function("approx_top_k_combine", "sketch", max_tracked).alias("sketch"),
        F.sum("rows").alias("total_rows"),
    )
    top_keys = inline(
        call_function("approx_top_k_estimate", "sketch", lit(MAX_REPORTED_KEYS))
    )
    estimates = merged.select(top_keys.alias("customer_id", "est_rows"), "total_rows")
    return estimates.where(col("est_rows") >= HOT_KEY_MIN_SHARE * col("total_rows"))


def _aggregate_window_matches(
    left: Side, right: Side, **aggregates: RunningAggregate
) -> DataFrame:
    """Add aggregates to each left row, computed over its matching right rows within ``JOIN_WINDOW``."""
    return window_aggregate(
        left, right, "customer_id", -JOIN_WINDOW, JOIN_WINDOW, **aggregates
    )
