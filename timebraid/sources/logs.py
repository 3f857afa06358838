"""Decode the input logs into a single DataFrame of records and split it into join sides."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    isnotnull,
    lit,
    octet_length,
    sha2,
    unhex,
    unix_micros,
    when,
)

from timebraid.model import (
    ARRIVAL_ORDER,
    ENVELOPE_SCHEMA,
    ENVELOPE_COLUMNS,
    INPUT_FORMATS,
    LOG_ARRIVAL_ORDER,
    ORDERS_TOPIC,
    POSITION_COLUMNS,
    RecordFormat,
)
from timebraid.operators.decoding import decode, valid
from timebraid.operators.side import Side
from timebraid.sources.folder import Folder
from timebraid.sources.scratch import COMPRESSED_OPTIONS, stage, stage_with_metrics
from timebraid.sources.tables import AppendTable

REJECT_SCHEMA = f"{ENVELOPE_SCHEMA}, reason string"

# Columns retained for every decoded record: join key, record time and arrival order.
RECORD_COLUMNS = ("customer_id", "record_ts", *ARRIVAL_ORDER)
_ORDER_COLUMNS = ("order_id", "product_id", "amount")
_CUSTOMER_COLUMNS = ("tier",)
PAYLOAD_COLUMNS = (*_ORDER_COLUMNS, *_CUSTOMER_COLUMNS, "payload_ts")
RECORD_SCHEMA = (
    "customer_id string, record_ts timestamp, arrival_ts timestamp, is_order boolean, "
    "log_partition bigint, log_offset bigint, order_id string, product_id string, amount double, "
    "tier string, payload_ts timestamp"
)

# Tie-breakers for records with equal timestamps, for each time column a join can use.
_TIE_BREAKS = {
    "arrival_ts": POSITION_COLUMNS,
    "record_ts": LOG_ARRIVAL_ORDER,
    "payload_ts": LOG_ARRIVAL_ORDER,
}


@dataclass(frozen=True)
class Logs:
    """Batch or streaming logs in the standard envelope and their payload formats, keyed by input topic."""

    by_topic: Mapping[str, DataFrame]
    formats: Mapping[str, RecordFormat] = field(default_factory=INPUT_FORMATS.copy)

    def envelopes(self) -> DataFrame:
        """Return all records, valid or not, without decoding them."""
        return union(self.by_topic.values())

    def decoded(self) -> DataFrame:
        """Return all records with ``is_order``, their payload columns and the rejection ``reason``, if any."""
        return union(
            decode(repartition_for_decoding(log_df), self.formats[topic]).withColumn(
                "is_order", lit(topic == ORDERS_TOPIC)
            )
            for topic, log_df in self.by_topic.items()
        )

    def records(self, *columns: str) -> DataFrame:
        """Return the valid records, decoded once and staged for jobs that scan them several times.

        The result contains ``RECORD_COLUMNS`` and the given columns.
        """
        return stage(valid(self.decoded()).select(*_record_columns(columns)))


class Quarantine(AppendTable):
    """A table of invalid records, each with its original envelope and rejection reason."""

    def __init__(self, folder: Folder):
        super().__init__(folder, REJECT_SCHEMA)

    def screen(self, decoded_df: DataFrame, part: str, *columns: str) -> DataFrame:
        """Quarantine the invalid records as ``part`` and return the valid ones, as ``Logs.records`` does."""
        valid_df, rejected_df, rejected_count = split_valid_and_rejected(
            decoded_df, *columns
        )
        if rejected_count:
            self.append(rejected_df, part)
        return valid_df


def prune_columns(decoded_df: DataFrame, *columns: str) -> DataFrame:
    """Select ``RECORD_COLUMNS``, ``columns`` and ``reason``; rejected records also keep their envelope."""
    selected_columns = _record_columns(columns)
    is_rejected = isnotnull("reason")
    envelope_columns = [
        when(is_rejected, col(name)).alias(name)
        for name in ENVELOPE_COLUMNS
        if name not in selected_columns
    ]
    return decoded_df.select(*selected_columns, *envelope_columns, "reason")


def split_valid_and_rejected(
    decoded_df: DataFrame, *columns: str, apart: bool = False
) -> tuple[DataFrame, DataFrame, int]:
    """Return the valid records, the rejected records and the rejected count from one decoding pass.

    Valid records have the same columns as ``Logs.records``; rejected records keep their full envelope.
    With ``apart``, rejected records get their own partition and are read without scanning the valid ones.
    Use it under ``CONCURRENT_WRITE_SETTINGS``, since the partitioned write otherwise requires a sort.
    """
    pruned_df = prune_columns(decoded_df, *columns)
    rejected_count = count("reason")
    if apart:
        flagged_df = pruned_df.withColumn("_rejected", isnotnull("reason"))
        staged_df, metrics = stage_with_metrics(
            flagged_df, COMPRESSED_OPTIONS, "_rejected", rejects=rejected_count
        )
        records_df = staged_df.where(~col("_rejected"))
        rejected_df = staged_df.where("_rejected")
    else:
        records_df, metrics = stage_with_metrics(
            pruned_df, COMPRESSED_OPTIONS, rejects=rejected_count
        )
        rejected_df = records_df.where(isnotnull("reason"))
    return (
        valid(records_df).select(*_record_columns(columns)),
        rejected_df.select(*ENVELOPE_COLUMNS, "reason"),
        metrics["rejects"],
    )


def build_join_sides(records_df: DataFrame, time_column: str) -> tuple[Side, Side]:
    """Split decoded records into the ``order`` and ``customer`` sides of a join ordered by ``time_column``."""
    orders_df = records_df.where(col("is_order")).drop("is_order", *_CUSTOMER_COLUMNS)
    customers_df = records_df.where(~col("is_order")).drop("is_order", *_ORDER_COLUMNS)
    tie_breakers = _TIE_BREAKS[time_column]
    return Side(orders_df, "order", time_column, tie_breakers), Side(
        customers_df, "customer", time_column, tie_breakers
    )


def pair_position_columns() -> list[Column]:
    """Return the log partition and offset columns for both sides of a join result."""
    return [
        col(f"{side}.log_{suffix}").alias(f"{side}_{suffix}")
        for side in ("order", "customer")
        for suffix in ("partition", "offset")
    ]


def fingerprint() -> Column:
    """Return a SHA-256 digest of the key, value and record time, used to deduplicate resent records."""
    # Length prefixes distinguish null from an empty string and mark where the key ends.
    lengths = [
        coalesce(octet_length(name), lit(-1)) for name in ("msg_key", "msg_value")
    ]
    header = [number.cast("string") for number in (unix_micros("record_ts"), *lengths)]
    return unhex(sha2(concat_ws(" ", *header, "msg_key", "msg_value"), 256)).alias(
        "fingerprint"
    )


def union(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def repartition_for_decoding(log_df: DataFrame) -> DataFrame:
    """Repartition a batch log whose scan would use at most half the cores, since decoding costs more than reading."""
    parallelism = log_df.sparkSession.sparkContext.defaultParallelism
    if log_df.isStreaming or 2 * log_df.rdd.getNumPartitions() > parallelism:
        return log_df
    return log_df.repartition(parallelism, *POSITION_COLUMNS)


def _record_columns(columns: Iterable[str]) -> list[str]:
    return list(dict.fromkeys([*RECORD_COLUMNS, *columns]))
