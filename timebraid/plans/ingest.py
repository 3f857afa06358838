"""Decode raw logs into typed tables and normalized logs, quarantining invalid records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from timebraid.functions.wire import encode
from timebraid.model import (
    ARRIVAL_ORDER,
    CUSTOMER_FORMAT,
    CUSTOMERS_TOPIC,
    ENVELOPE_COLUMNS,
    INPUT_FORMATS,
    ORDERS_TOPIC,
    PARTITION_COLUMNS,
    POSITION_COLUMNS,
    RecordFormat,
)
from timebraid.operators.decoding import decode, fail_on_invalid
from timebraid.operators.sizing import broadcast_if_small
from timebraid.operators.timeline import Timeline, count_of
from timebraid.sources.dataset import Dataset
from timebraid.sources.folder import Folder
from timebraid.sources.logs import Logs, Quarantine, repartition_for_decoding
from timebraid.sources.scratch import create_scratch_folder, scratch_scope, stage
from timebraid.sources.topics import assign_partitions_and_offsets

REKEYED_TOPIC = "by-customer-topic"
REKEYED_PARTITIONS = 12


def decode_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the order log into a typed table with one row per valid record."""
    log = Dataset(spark, data_dir).table("order_log")
    table = write_typed_table(log, ORDERS_TOPIC, create_scratch_folder(spark, "orders"))
    return table.withColumnRenamed("payload_ts", "order_ts")


def decode_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the customer log into a typed table with one row per valid record."""
    log = Dataset(spark, data_dir).table("customer_log")
    table = write_typed_table(
        log, CUSTOMERS_TOPIC, create_scratch_folder(spark, "customers")
    )
    return table.withColumnRenamed("payload_ts", "customer_ts")


def decode_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine records from both logs that fail to decode, with the rejection reason."""
    quarantine = Quarantine(create_scratch_folder(spark, "rejects"))
    quarantine.append(
        Dataset(spark, data_dir).logs().decoded().where(isnotnull("reason")), "retained"
    )
    return quarantine.read().drop("record_ts", "arrival_ts")


def decode_strict_stop(
    spark: SparkSession, data_dir: str, fail: bool = False
) -> DataFrame:
    """Report, per partition, the offset where a fail-fast consumer would stop and the count of unread records.

    If ``fail`` is set, the job instead raises an error identifying an invalid record.
    """
    decoded = Dataset(spark, data_dir).logs().decoded()
    checked = fail_on_invalid(decoded) if fail else decoded
    records = stage(
        checked.select("topic", *POSITION_COLUMNS, isnull("reason").alias("valid"))
    )
    stop_offsets = (
        records.where(~col("valid"))
        .groupBy(*PARTITION_COLUMNS)
        .agg(F.min("log_offset").alias("stop_offset"))
    )
    is_blocked = coalesce(col("log_offset") >= col("stop_offset"), lit(False))
    return (
        records.join(broadcast_if_small(stop_offsets), list(PARTITION_COLUMNS), "left")
        .groupBy(*PARTITION_COLUMNS, "stop_offset")
        .agg(
            count_if(~is_blocked).alias("decoded"),
            count_if(is_blocked).alias("blocked"),
            count_if(is_blocked & col("valid")).alias("blocked_valid"),
        )
    )


def recode_customer_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-encode the customer log in the standard format, passing null values through unchanged."""
    log = Dataset(spark, data_dir).table("customer_log")
    recoded = write_standard_log(
        log, CUSTOMER_FORMAT, create_scratch_folder(spark, "recoded")
    )
    return recoded.select(*POSITION_COLUMNS, "msg_key", "msg_value")


def rekey_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge both logs into one keyed by the payload's customer ID, preserving arrival order."""
    log = write_rekeyed_log(
        Dataset(spark, data_dir).logs(), create_scratch_folder(spark, "rekeyed")
    )
    numbered = (
        Timeline.of(log, ["msg_key"], ["log_offset"])
        .with_running(key_position=count_of())
        .rows
    )
    return numbered.select(
        "source.topic",
        "source.log_partition",
        "source.log_offset",
        col("source.msg_key").alias("old_key"),
        col("msg_key").alias("new_key"),
        "record_ts",
        "key_position",
        col("log_partition").alias("new_partition"),
        col("log_offset").alias("new_offset"),
    )


def write_typed_table(
    log: DataFrame, topic: str, output_dir: Folder, strict: bool = False
) -> DataFrame:
    """Decode a log into ``output_dir/table`` and ``output_dir/rejects``; ``strict`` fails on a reject instead."""
    columns = [*INPUT_FORMATS[topic].columns, "payload_ts", "time_defaulted"]
    decoded = Logs({topic: log}).decoded()
    with scratch_scope():
        checked = fail_on_invalid(decoded) if strict else decoded
        records = Quarantine(output_dir / "rejects").screen(checked, topic, *columns)
        return (output_dir / "table").write(
            records.select(*POSITION_COLUMNS, "record_ts", *columns)
        )


def write_standard_log(
    log: DataFrame, record_format: RecordFormat, output_dir: Folder
) -> DataFrame:
    """Re-encode a log's values into ``output_dir/log``; invalid non-null values go to ``output_dir/rejects``.

    Re-encoding is idempotent, with one exception: a missing timestamp defaulted from a pre-1970
    record time is not valid as an explicit timestamp, so a second pass would quarantine the record.
    """
    encoded = encode(struct(*record_format.columns, "payload_ts"), record_format)
    value = when(isnull("reason"), encoded).otherwise(col("msg_value"))
    is_valid_or_null = isnull("reason") | isnull("msg_value")
    with scratch_scope():
        recoded = decode(repartition_for_decoding(log), record_format).withColumn(
            "msg_value", value
        )
        staged = stage(recoded.select(*ENVELOPE_COLUMNS, "reason"))
        Quarantine(output_dir / "rejects").append(
            staged.where(~is_valid_or_null), "recoded"
        )
        return (output_dir / "log").write(staged.where(is_valid_or_null).drop("reason"))


def write_rekeyed_log(
    logs: Logs, output_dir: Folder, num_partitions: int = REKEYED_PARTITIONS
) -> DataFrame:
    """Write valid records to ``output_dir/log`` keyed by customer ID, with their lineage in ``source``."""
    with scratch_scope():
        records = Quarantine(output_dir / "rejects").screen(
            logs.decoded(), "rekeyed", "topic", "msg_key", "msg_value"
        )
        messages = records.select(
            col("customer_id").alias("msg_key"),
            "msg_value",
            "record_ts",
            "arrival_ts",
            struct("topic", *POSITION_COLUMNS, "msg_key").alias("source"),
            *(col(name).alias(f"source_{name}") for name in ARRIVAL_ORDER),
        )
        partitioned = assign_partitions_and_offsets(
            messages, [f"source_{name}" for name in ARRIVAL_ORDER], num_partitions
        )
        log = partitioned.withColumn("topic", lit(REKEYED_TOPIC))
        return (output_dir / "log").write(log.select(*ENVELOPE_COLUMNS, "source"))
