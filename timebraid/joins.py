"""Names and output message formats of the five standard joins of orders with customer records.

The streaming jobs and the batch backfill share these definitions, so both write the same logs.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, from_json, isnotnull, lit, struct, when

from timebraid.functions import shop, wire
from timebraid.model import CUSTOMER_FORMAT, ENRICHED_ORDER_FORMAT, ORDER_FORMAT
from timebraid.sources.logs import pair_position_columns

# Output log schema. Each message includes the partitions and offsets of its source records, so
# consumers can detect duplicate deliveries. ``batch_id`` is null outside a streaming job.
RESULT_SCHEMA = (
    "msg_key string, msg_value string, record_ts timestamp, order_partition bigint, "
    "order_offset bigint, customer_partition bigint, customer_offset bigint, "
    "tier_record_ts timestamp, batch_id bigint"
)

# Sides that must be non-null per join type. Filtering the next type's results on them yields this type's.
REQUIRED_SIDES = {"inner": ["order", "customer"], "left": ["order"], "outer": []}


def output_topic(job_name: str) -> str:
    """Return the name of a job's output topic."""
    return f"{job_name}-topic"


@dataclass(frozen=True)
class JoinSpec:
    """A stream-stream window join if ``windowed``, otherwise a stream-table join with the customer table."""

    name: str
    windowed: bool
    how: str

    def messages(
        self,
        df: DataFrame,
        batch_id: int | None = None,
        narrower: Sequence[JoinSpec] = (),
    ) -> DataFrame:
        """Serialize join results with ``order`` and ``customer`` structs as output log records.

        An outer join nests both records and is keyed by customer. The others write the order with
        its tier, keyed by order. The record timestamp comes from the order when present.

        ``narrower`` lists more restrictive joins of the same kind to serialize in the same pass.
        If there are any, an extra ``how`` column identifies each record's join type.
        """
        order = col("order")
        customer = col("customer")
        lineage_cols = [
            coalesce(order["record_ts"], customer["record_ts"]).alias("record_ts"),
            *pair_position_columns(),
            customer["record_ts"].alias("tier_record_ts"),
            lit(batch_id).cast("bigint").alias("batch_id"),
        ]
        if not narrower:
            return df.select(*self._key_and_value(), *lineage_cols)

        joins = [self, *narrower]
        # Inner and left joins share a layout, so a result is encoded once for both.
        encoded_df = df.withColumns(
            {join._layout: struct(*join._key_and_value()) for join in joins}
        )
        message_cols = [
            when(join._has_sides(), col(join._layout)).alias(join.how) for join in joins
        ]
        messages_df = encoded_df.unpivot(
            lineage_cols, message_cols, "how", "_message"
        ).where(isnotnull("_message"))
        return messages_df.select("_message.*", "*").drop("_message")

    def decode(self, df: DataFrame, *keep_cols: str) -> DataFrame:
        """Parse an output log, returning ``keep_cols`` followed by the message fields as columns."""
        message = col("_message")
        if self.how != "outer":
            parsed_df = df.withColumn(
                "_message",
                from_json("msg_value", wire.wire_schema(ENRICHED_ORDER_FORMAT)),
            )
            return parsed_df.select(
                *keep_cols,
                *wire.from_wire(message, ENRICHED_ORDER_FORMAT, payload_ts="order_ts"),
            )
        nested_schema = f"order {wire.wire_schema(ORDER_FORMAT)}, customer {wire.wire_schema(CUSTOMER_FORMAT)}"
        return df.withColumn("_message", from_json("msg_value", nested_schema)).select(
            *keep_cols,
            *wire.from_wire(
                message["order"],
                ORDER_FORMAT,
                customer_id="order_customer_id",
                payload_ts="order_ts",
            ),
            *wire.from_wire(
                message["customer"], CUSTOMER_FORMAT, payload_ts="customer_ts"
            ),
        )

    def trace_line(self) -> Column:
        """Format the trace line for a join result with ``order`` and ``customer`` structs."""
        format_trace = (
            shop.outer_trace if self.how == "outer" else shop.enrichment_trace
        )
        return format_trace(col("order"), col("customer"))

    @property
    def _layout(self) -> str:
        return "nested" if self.how == "outer" else "flat"

    def _has_sides(self) -> Column:
        return reduce(and_, map(isnotnull, REQUIRED_SIDES[self.how]), lit(True))

    def _key_and_value(self) -> tuple[Column, Column]:
        order = col("order")
        customer = col("customer")
        if self._layout == "nested":
            key = coalesce(order["customer_id"], customer["customer_id"])
            value = wire.nest_json(
                order=wire.encode(order, ORDER_FORMAT),
                customer=wire.encode(customer, CUSTOMER_FORMAT),
            )
        else:
            key = order[ENRICHED_ORDER_FORMAT.key_column]
            tier = shop.tier_or_unknown(customer["tier"])
            value = wire.encode(
                order.withField("customer_tier", tier), ENRICHED_ORDER_FORMAT
            )
        return key.alias("msg_key"), value.alias("msg_value")


WINDOW_INNER = JoinSpec(
    "customer-orders-stream-stream-inner", windowed=True, how="inner"
)
WINDOW_LEFT = JoinSpec("customer-orders-stream-stream-left", windowed=True, how="left")
WINDOW_OUTER = JoinSpec(
    "customer-orders-stream-stream-outer", windowed=True, how="outer"
)
TABLE_INNER = JoinSpec(
    "customer-orders-stream-table-inner", windowed=False, how="inner"
)
TABLE_LEFT = JoinSpec("customer-orders-stream-table-left", windowed=False, how="left")

JOINS = {
    join.name: join
    for join in (WINDOW_INNER, WINDOW_LEFT, WINDOW_OUTER, TABLE_INNER, TABLE_LEFT)
}
DEFAULT_JOIN = TABLE_LEFT
