"""The shop's business rules as column expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    create_map,
    format_string,
    isnull,
    lit,
    try_element_at,
    unix_seconds,
    when,
)

from timebraid.model import UNKNOWN_TIER

# Loyalty tier transitions. Any value without an entry resets to FIRST_TIER.
NEXT_TIER = {"BRONZE": "SILVER", "SILVER": "GOLD"}
FIRST_TIER = "BRONZE"

# An order id is this prefix followed by the order counter, zero-padded to at least six digits.
ORDER_ID_PREFIX = "ORD"
ORDER_COUNTER_FORMAT = "%06d"

# Trace line formats for enriched orders and outer join results.
ENRICHMENT_TRACE_FORMAT = "[consumer join][%d] customerId: %s, orderId: %s, tier: %s"
OUTER_TRACE_FORMAT = "[consumer join][%d] %s customerId: %s"


def order_id(counter: Column) -> Column:
    """Build the published order id from the order counter."""
    # Formatting is several times slower than a cast, and only short counters need padding.
    digits = when(counter >= 100_000, counter.cast("string"))
    return concat(
        lit(ORDER_ID_PREFIX),
        digits.otherwise(format_string(ORDER_COUNTER_FORMAT, counter)),
    )


def next_tier(tier: Column) -> Column:
    """Return the tier that follows ``tier`` in the rotation."""
    next_tier_map = create_map(
        *(lit(name) for transition in NEXT_TIER.items() for name in transition)
    )
    return coalesce(try_element_at(next_tier_map, tier), lit(FIRST_TIER))


def tier_or_unknown(tier: Column | str) -> Column:
    """Return the tier, or ``UNKNOWN_TIER`` for an order with no matching tier."""
    return coalesce(tier, lit(UNKNOWN_TIER))


def finite_or_null(amount: Column | str) -> Column:
    """Replace infinite and NaN amounts with null."""
    amount = col(amount) if isinstance(amount, str) else amount
    return when(F.abs(amount) < float("inf"), amount)


def revenue(amount: Column | str) -> Column:
    """Sum the finite amounts in a group, returning zero if there are none."""
    return coalesce(F.sum(finite_or_null(amount)), lit(0.0))


def match_kind(order: Column | str, customer: Column | str) -> Column:
    """Classify an outer join result by which sides are present; a null column marks a missing side."""
    return (
        when(isnull(order), "CUSTOMER_ONLY")
        .when(isnull(customer), "ORDER_ONLY")
        .otherwise("BOTH")
    )


def enrichment_trace(order: Column, customer: Column) -> Column:
    """Format the trace line that reports the tier assigned to an order."""
    return format_string(
        ENRICHMENT_TRACE_FORMAT,
        unix_seconds(order["payload_ts"]),
        order["customer_id"],
        order["order_id"],
        tier_or_unknown(customer["tier"]),
    )


def outer_trace(order: Column, customer: Column) -> Column:
    """Format the trace line for an outer join result, using the order's fields when present."""
    return format_string(
        OUTER_TRACE_FORMAT,
        unix_seconds(coalesce(order["payload_ts"], customer["payload_ts"])),
        match_kind(order, customer),
        coalesce(order["customer_id"], customer["customer_id"]),
    )
