"""The shop's data model: topics, the log envelope schema and the JSON payload formats."""

from dataclasses import dataclass
from datetime import timedelta
from typing import Literal, NamedTuple

# Topic names and defaults shared by producers and consumers.
ORDERS_TOPIC = "orders-topic"
CUSTOMERS_TOPIC = "customers-topic"
UNKNOWN_TIER = "Unknown"
JOIN_WINDOW = timedelta(seconds=10)
NO_GRACE = timedelta(0)

# One row per log record. The producer sets ``record_ts``; the log sets ``arrival_ts``.
ENVELOPE_SCHEMA = (
    "topic string, log_partition bigint, log_offset bigint, msg_key string, msg_value string, "
    "record_ts timestamp, arrival_ts timestamp"
)
ENVELOPE_COLUMNS = tuple(field.split()[0] for field in ENVELOPE_SCHEMA.split(","))
PARTITION_COLUMNS = ("topic", "log_partition")
POSITION_COLUMNS = ("log_partition", "log_offset")

# Sort keys for arrival order within one log and across both. On equal arrival times, customer
# records sort first so that they are visible to orders.
LOG_ARRIVAL_ORDER = ("arrival_ts", *POSITION_COLUMNS)
ARRIVAL_ORDER = ("arrival_ts", "is_order", *POSITION_COLUMNS)


class Member(NamedTuple):
    """A required field of a JSON record and the column it is decoded into."""

    name: str
    column: str
    type: Literal["string", "double"] = "string"


@dataclass(frozen=True)
class RecordFormat:
    """Schema of a flat JSON object: required fields and an optional timestamp from ``first_year`` to 9999."""

    members: tuple[Member, ...]
    key_column: str
    time_member: str = "timestamp"
    first_year: int = 1970

    def __post_init__(self) -> None:
        if self.first_year > 1970:
            raise ValueError("first_year can only be moved back from 1970")

    @property
    def columns(self) -> list[str]:
        return [member.column for member in self.members]


# Wire formats, with fields in serialization order.
ORDER_FORMAT = RecordFormat(
    members=(
        Member("orderId", "order_id"),
        Member("customerId", "customer_id"),
        Member("productId", "product_id"),
        Member("amount", "amount", "double"),
    ),
    key_column="order_id",
)
CUSTOMER_FORMAT = RecordFormat(
    members=(Member("customerId", "customer_id"), Member("tier", "tier")),
    key_column="customer_id",
)
ENRICHED_ORDER_FORMAT = RecordFormat(
    members=(
        Member("orderId", "order_id"),
        Member("customerId", "customer_id"),
        Member("customerTier", "customer_tier"),
        Member("productId", "product_id"),
        Member("amount", "amount", "double"),
    ),
    key_column="order_id",
)

INPUT_FORMATS = {ORDERS_TOPIC: ORDER_FORMAT, CUSTOMERS_TOPIC: CUSTOMER_FORMAT}
