"""Measure the effect of out-of-order records on window joins, and the grace period needed to handle them.

Both inputs of a join share one stream time. A record is late when, at its arrival, stream time is
already more than the window plus the grace period past its record time.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    greatest,
    lit,
    timestamp_micros,
    unix_micros,
    unix_seconds,
    when,
)

from timebraid.functions.clock import SECOND_US, elapsed_us, floor_to, to_micros
from timebraid.functions.shop import match_kind, tier_or_unknown
from timebraid.model import (
    ARRIVAL_ORDER,
    JOIN_WINDOW,
    LOG_ARRIVAL_ORDER,
    NO_GRACE,
    ORDERS_TOPIC,
    PARTITION_COLUMNS,
    POSITION_COLUMNS,
)
from timebraid.operators import anchored
from timebraid.operators.lookup import look_up
from timebraid.operators.match_counts import Trial, match_counts
from timebraid.operators.side import Side
from timebraid.operators.stream_time import is_late, with_stream_time
from timebraid.operators.timeline import Timeline, min_of, sum_of
from timebraid.operators.window_join import window_join, without_partner
from timebraid.sources.dataset import Dataset
from timebraid.sources.folder import Folder
from timebraid.sources.logs import Logs, pair_position_columns, build_join_sides
from timebraid.sources.scratch import create_scratch_folder, scratch_scope, stage

# (window, grace) settings in seconds. Two sum to 15 and two to 5, to compare different splits of one total.
WINDOW_AND_GRACE_SECONDS = ((10, 0), (10, 5), (15, 0), (5, 0), (4, 1))
TARGET_PERMILLES = (900, 950, 990, 999, 1000)


def stream_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each log record with its partition's stream time and its lag behind that time."""
    records = (
        Dataset(spark, data_dir)
        .logs()
        .envelopes()
        .select("topic", *POSITION_COLUMNS, "record_ts")
    )
    with_lag = with_stream_time(
        records, "record_ts", ["log_offset"], per=PARTITION_COLUMNS
    )
    return with_lag.withColumnRenamed("lag_us", "behind_us")


def late_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the late records dropped by the ten-second joins, with the grace period each would have needed."""
    records = write_by_lateness(
        Dataset(spark, data_dir).logs(),
        create_scratch_folder(spark, "lateness") / "records",
    )
    return records.where(col("timing") == "late").select(
        "topic",
        *POSITION_COLUMNS,
        "customer_id",
        "record_ts",
        "stream_ts",
        (col("lag_us") - to_micros(JOIN_WINDOW)).alias("grace_needed_us"),
    )


def window_join_with_grace(
    spark: SparkSession, data_dir: str, grace: timedelta = timedelta(seconds=5)
) -> DataFrame:
    """Replay the ten-second inner join with a grace period, flagging pairs that would be dropped without it."""
    records = _get_records_with_stream_time(
        Dataset(spark, data_dir).logs(), "order_id", "tier"
    )
    on_time = stage(
        records.where(~is_late(grace=grace)).withColumn("needed_grace", is_late())
    )
    return window_join(*build_join_sides(on_time, "record_ts"), "customer_id").select(
        *pair_position_columns(),
        "order.order_id",
        col("customer.tier").alias("customer_tier"),
        (col("order.needed_grace") | col("customer.needed_grace")).alias(
            "needed_grace"
        ),
    )


def window_size_vs_grace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare matched, unmatched and late counts across window sizes and grace periods."""
    lateness_limits = {window + grace for window, grace in WINDOW_AND_GRACE_SECONDS}
    on_time_flags = {
        f"within_{limit}s": ~is_late(timedelta(seconds=limit))
        for limit in lateness_limits
    }
    records = stage(
        _get_records_with_stream_time(Dataset(spark, data_dir).logs())
        .withColumns(on_time_flags)
        .drop("stream_ts", "lag_us")
    )
    trials = [
        Trial(timedelta(seconds=window), among=f"within_{window + grace}s")
        for window, grace in WINDOW_AND_GRACE_SECONDS
    ]
    setting = lit([list(pair) for pair in WINDOW_AND_GRACE_SECONDS])[col("trial")]
    return match_counts(
        *build_join_sides(records, "record_ts"), "customer_id", trials
    ).select(
        setting[0].alias("window_s"),
        setting[1].alias("grace_s"),
        col("excluded_left").alias("late_orders"),
        col("excluded_right").alias("late_changes"),
        "pairs",
        col("unmatched_left").alias("unmatched_orders"),
        col("unmatched_right").alias("unmatched_changes"),
    )


def grace_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the minimum grace period, in whole seconds, that meets each target on-time rate per topic."""
    excess_lag_us = greatest(col("lag_us") - to_micros(JOIN_WINDOW), lit(0))
    required_grace_s = unix_seconds(
        timestamp_micros(floor_to(excess_lag_us + SECOND_US - 1, SECOND_US))
    )
    histogram = stage(
        _get_records_with_stream_time(Dataset(spark, data_dir).logs(), "topic")
        .groupBy("topic", required_grace_s.alias("needed"))
        .count()
    )
    cumulative_counts = Timeline.of(histogram, ["topic"], ["needed"]).with_running(
        kept=sum_of("count"), lost=sum_of("count").after()
    )
    return (
        cumulative_counts.rows.withColumn(
            "records", col("kept") + coalesce("lost", lit(0))
        )
        .withColumn("target_permille", explode(lit(list(TARGET_PERMILLES))))
        .where(col("kept") * 1000 >= col("records") * col("target_permille"))
        .groupBy("topic", "target_permille", "records")
        .agg(F.min("needed").alias("grace_s"), F.min("kept").alias("kept"))
    )


def unmatched_release_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return when stream time passed the end of each unmatched record's window, or null if it never did."""
    on_time = stage(
        _get_records_with_stream_time(Dataset(spark, data_dir).logs(), "topic")
        .where(~is_late())
        .drop("stream_ts")
    )
    orders, customers = build_join_sides(on_time, "record_ts")
    unmatched = without_partner(
        orders, customers, "customer_id", JOIN_WINDOW
    ).unionByName(without_partner(customers, orders, "customer_id", JOIN_WINDOW))
    window_end = (unix_micros("record_ts") + to_micros(JOIN_WINDOW)).alias("window_end")
    buffered = stage(
        unmatched.select("topic", *POSITION_COLUMNS, "arrival_ts", window_end)
    )
    # The first record past a given time is always one that advanced stream time.
    stream_time_advances = on_time.where(col("lag_us") == 0)
    released = look_up(
        Side(buffered, "held", "window_end", POSITION_COLUMNS),
        Side(stream_time_advances, "advance", "record_ts", POSITION_COLUMNS),
        on=[],
        released_ts=min_of("arrival_ts").after(),
    )
    return released.select(
        "topic",
        *POSITION_COLUMNS,
        "released_ts",
        elapsed_us("arrival_ts", "released_ts").alias("held_us"),
    )


def window_join_lenient_lateness(
    spark: SparkSession, data_dir: str, grace: timedelta = NO_GRACE
) -> DataFrame:
    """Replay an outer window join that never drops late records, for comparison with such deployments.

    A record is retained until stream time is two windows plus the grace period past it. An incoming
    record, even a late one, joins against the other side's retained records. A record is emitted as
    unmatched if it has no match when its window closes, which is immediate for a late record.
    It may still match afterwards. ``late`` flags the rows produced by a late arrival.
    """
    records = stage(
        _get_records_with_stream_time(
            Dataset(spark, data_dir).logs(), "order_id", "tier"
        )
    )
    order = col("order")
    customer = col("customer")
    order_arrived_last = order["arrival_ts"] >= customer["arrival_ts"]
    match_stream_ts = greatest(order["stream_ts"], customer["stream_ts"])
    buffered_record_ts = when(order_arrived_last, customer["record_ts"]).otherwise(
        order["record_ts"]
    )
    pairs = stage(
        window_join(*build_join_sides(records, "record_ts"), "customer_id")
        .where(
            elapsed_us(buffered_record_ts, match_stream_ts)
            <= to_micros(2 * JOIN_WINDOW + grace)
        )
        .withColumn(
            "lag_us",
            when(order_arrived_last, order["lag_us"]).otherwise(customer["lag_us"]),
        )
    )

    def get_unmatched_records(side: Side) -> DataFrame:
        arrived_last = (
            order_arrived_last if side.name == "order" else ~order_arrived_last
        )
        is_window_open = elapsed_us(
            f"{side.name}.record_ts", match_stream_ts
        ) <= to_micros(JOIN_WINDOW + grace)
        matched = pairs.where(arrived_last | is_window_open).select(
            *(f"{side.name}.{name}" for name in POSITION_COLUMNS)
        )
        unmatched = side.rows.join(
            matched.distinct(), list(POSITION_COLUMNS), "left_anti"
        )
        return unmatched.select(side.record.alias(side.name), "lag_us")

    results = pairs
    for side in build_join_sides(records, "record_ts"):
        results = results.unionByName(
            get_unmatched_records(side), allowMissingColumns=True
        )
    return results.select(
        *pair_position_columns(),
        coalesce("order.customer_id", "customer.customer_id").alias("customer_id"),
        "order.order_id",
        tier_or_unknown("customer.tier").alias("customer_tier"),
        match_kind(order, customer).alias("match_kind"),
        is_late(grace=grace).alias("late"),
    )


def anchored_windows(
    spark: SparkSession,
    data_dir: str,
    size: timedelta = timedelta(seconds=4),
    grace: timedelta = timedelta(seconds=1),
) -> DataFrame:
    """Group each customer's orders into windows anchored at their first order, with a grace period for late ones."""
    orders = Dataset(spark, data_dir).logs(ORDERS_TOPIC).records().drop("is_order")
    windowed = anchored.anchored_windows(
        orders, "customer_id", "record_ts", LOG_ARRIVAL_ORDER, size, grace
    )
    return windowed.select(
        *POSITION_COLUMNS, "customer_id", "record_ts", "status", "anchor_ts"
    )


def write_by_lateness(
    logs: Logs,
    output_dir: Folder,
    within: timedelta = JOIN_WINDOW,
    grace: timedelta = NO_GRACE,
) -> DataFrame:
    """Write the valid records with their envelopes to ``timing=late`` and ``timing=on_time``."""
    with scratch_scope():
        timing = when(is_late(within, grace), "late").otherwise("on_time")
        records = _get_records_with_stream_time(
            logs, "topic", "msg_key", "msg_value"
        ).withColumn("timing", timing)
        records.write.partitionBy("timing").parquet(output_dir.path)
    return output_dir.read(records.schema)


def _get_records_with_stream_time(logs: Logs, *columns: str) -> DataFrame:
    return with_stream_time(logs.records(*columns), "record_ts", ARRIVAL_ORDER)
