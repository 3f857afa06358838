"""Data quality audits of the input logs: offsets, keys, timestamps and idle periods."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    countDistinct,
    count_if,
    explode,
    isnull,
    lag,
    lit,
    map_from_arrays,
    percentile_approx,
    unix_micros,
    when,
)

from timebraid.functions.clock import elapsed_us, floor_to, to_micros, utc_day
from timebraid.functions.shop import tier_or_unknown
from timebraid.model import (
    JOIN_WINDOW,
    ORDERS_TOPIC,
    PARTITION_COLUMNS,
    POSITION_COLUMNS,
)
from timebraid.operators.decoding import valid
from timebraid.operators.lookup import count_between, look_up
from timebraid.operators.side import Side
from timebraid.operators.timeline import Timeline, closest, sum_of
from timebraid.operators.window_join import window_join
from timebraid.sources.dataset import Dataset
from timebraid.sources.logs import fingerprint, pair_position_columns, build_join_sides
from timebraid.sources.scratch import stage

DELAY_PERMILLES = (500, 900, 950, 990, 999)


def log_partition_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each partition before a replay: offset range and gaps, invalid payloads and keys, and duplicates."""
    is_valid = isnull("reason")
    expected_key = when(col("is_order"), col("order_id")).otherwise(col("customer_id"))
    fingerprint_stats_df = (
        Dataset(spark, data_dir)
        .logs()
        .decoded()
        .groupBy(*PARTITION_COLUMNS, fingerprint())
        .agg(
            count("*").alias("records"),
            F.min("log_offset").alias("first"),
            F.max("log_offset").alias("last"),
            count_if(~is_valid).alias("invalid"),
            count_if(is_valid & ~expected_key.eqNullSafe(col("msg_key"))).alias(
                "wrong_keys"
            ),
        )
    )
    return fingerprint_stats_df.groupBy(*PARTITION_COLUMNS).agg(
        F.sum("records").alias("records"),
        F.min("first").alias("first_offset"),
        F.max("last").alias("last_offset"),
        (F.max("last") - F.min("first") - F.sum("records") + 1).alias(
            "missing_offsets"
        ),
        F.sum("invalid").alias("invalid"),
        F.sum("wrong_keys").alias("wrong_keys"),
        F.sum(col("records") - 1).alias("resent"),
    )


def order_id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find order ids shared by different orders, which would overwrite each other."""
    variants_df = (
        valid(Dataset(spark, data_dir).logs(ORDERS_TOPIC).decoded())
        .groupBy("order_id", "customer_id", "product_id", "amount", "payload_ts")
        .agg(
            count("*").alias("records"),
            F.min("record_ts").alias("first"),
            F.max("record_ts").alias("last"),
        )
    )
    return (
        variants_df.groupBy("order_id")
        .agg(
            count("*").alias("variants"),
            F.sum("records").alias("records"),
            countDistinct("customer_id").alias("customers"),
            F.min("first").alias("first_ts"),
            F.max("last").alias("last_ts"),
        )
        .where(col("variants") > 1)
    )


def idle_input_periods(
    spark: SparkSession, data_dir: str, longer_than: timedelta = timedelta(minutes=10)
) -> DataFrame:
    """Find each partition's idle periods and count the records that arrived on other partitions during them."""
    records_df = Dataset(spark, data_dir).logs().envelopes()
    # An idle period cannot fit inside a ``longer_than``-wide bucket, so one row per partition and bucket is enough.
    buckets_df = records_df.groupBy(
        *PARTITION_COLUMNS, floor_to(unix_micros("arrival_ts"), to_micros(longer_than))
    ).agg(F.min("arrival_ts").alias("first"), F.max("arrival_ts").alias("last"))
    previous_arrival = lag("last").over(
        Window.partitionBy(*PARTITION_COLUMNS).orderBy("first")
    )
    gaps_df = buckets_df.select(
        *PARTITION_COLUMNS,
        previous_arrival.alias("idle_from"),
        col("first").alias("idle_to"),
    )
    return count_between(
        stage(
            gaps_df.where(elapsed_us("idle_from", "idle_to") > to_micros(longer_than))
        ),
        first=unix_micros("idle_from") + 1,
        last=unix_micros("idle_to") - 1,
        right=Side(records_df, "record", "arrival_ts", POSITION_COLUMNS),
        on=[],
        name="records_elsewhere",
    )


def clock_skew_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily clock skew statistics between payload time and record time, including the exact median."""
    skew = when(~col("time_defaulted"), elapsed_us("payload_ts", "record_ts"))
    histogram_df = stage(
        valid(Dataset(spark, data_dir).logs().decoded())
        .groupBy("topic", utc_day("record_ts").alias("day"), skew.alias("skew"))
        .agg(count("*").alias("records"), count(skew).alias("timed"))
    )
    cumulative_counts = Timeline.of(
        histogram_df, ["topic", "day"], ["skew"]
    ).with_running(up_to=sum_of("timed"), above=sum_of("timed").after())
    is_upper_half = col("up_to") >= coalesce("above", lit(0))
    beyond_window_count = when(
        F.abs("skew") > to_micros(JOIN_WINDOW), col("timed")
    ).otherwise(0)
    return cumulative_counts.rows.groupBy("topic", "day").agg(
        F.sum("records").alias("records"),
        F.sum(col("records") - col("timed")).alias("time_absent"),
        F.sum(beyond_window_count).alias("beyond_window"),
        F.min("skew").alias("min_skew_us"),
        F.min(when(is_upper_half, col("skew"))).alias("median_skew_us"),
        F.max("skew").alias("max_skew_us"),
    )


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily quantiles of delivery delay per topic, with a rank error of at most 0.04%."""
    delay = elapsed_us("record_ts", "arrival_ts")
    quantiles = percentile_approx(
        delay, [permille / 1000 for permille in DELAY_PERMILLES], 2_500
    )
    daily_df = (
        Dataset(spark, data_dir)
        .logs()
        .envelopes()
        .groupBy("topic", utc_day("arrival_ts").alias("day"))
        .agg(count("*").alias("records"), quantiles.alias("delays"))
    )
    delay_by_permille = explode(map_from_arrays(lit(list(DELAY_PERMILLES)), "delays"))
    return daily_df.select("*", delay_by_permille.alias("permille", "delay_us")).select(
        "topic", "day", "permille", "records", "delay_us"
    )


def window_join_clock_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the pairs that the ten-second window join matches on record time or payload time, but not both."""
    records_df = Dataset(spark, data_dir).logs().records("payload_ts")

    def find_exclusive_matches(clock: str, other_clock: str) -> DataFrame:
        pairs_df = window_join(
            *build_join_sides(records_df, f"{clock}_ts"), "customer_id"
        ).select(
            *pair_position_columns(),
            lit(clock).alias("matches_on"),
            elapsed_us("order.record_ts", "customer.record_ts").alias("record_gap_us"),
            elapsed_us("order.payload_ts", "customer.payload_ts").alias(
                "payload_gap_us"
            ),
        )
        return pairs_df.where(F.abs(f"{other_clock}_gap_us") > to_micros(JOIN_WINDOW))

    return find_exclusive_matches("record", "payload").unionByName(
        find_exclusive_matches("payload", "record")
    )


def table_join_arrival_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders whose tier in the live table join (by arrival time) differs from their tier by record time."""
    records_df = Dataset(spark, data_dir).logs().records("order_id", "amount", "tier")
    live_df = stage(
        look_up(
            *build_join_sides(records_df, "arrival_ts"),
            "customer_id",
            live=closest("tier"),
        )
    )
    orders, customers = build_join_sides(records_df, "record_ts")
    comparison_df = look_up(
        orders.with_rows(live_df), customers, "customer_id", dated=closest("tier")
    ).select(
        *POSITION_COLUMNS,
        "order_id",
        "customer_id",
        "amount",
        tier_or_unknown("live").alias("live_tier"),
        tier_or_unknown("dated").alias("event_time_tier"),
    )
    return comparison_df.where(col("live_tier") != col("event_time_tier"))
