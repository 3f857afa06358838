"""Tests for the encoded join output messages, using a JSON parser independent of Spark."""

import json
from datetime import timedelta
from decimal import Decimal

import pytest

from tests.builders import START, START_S
from tests.compare import collect_rows, run_sql
from timebraid.definitions import load_sql_definition
from timebraid.plans.backfill import encode_customer_order, encode_outer_result


@pytest.fixture(scope="module")
def outer_results(rough_dir) -> dict[tuple, tuple[dict | None, dict | None]]:
    """Return the order and customer records of each outer join result, keyed by their partitions and offsets."""

    def load_records(job: str, *field_names: str) -> dict[tuple, dict]:
        decoded = {}
        for partition, offset, _, *values, payload_ts, _ in collect_rows(
            run_sql(load_sql_definition(job), rough_dir)
        ):
            seconds = (
                START_S
                + Decimal((payload_ts - START) // timedelta(microseconds=1)) / 10**6
            )
            decoded[partition, offset] = dict(
                zip(field_names, values), timestamp=seconds
            )
        return decoded

    orders = load_records(
        "decode_orders", "orderId", "customerId", "productId", "amount"
    )
    customers = load_records("decode_customers", "customerId", "tier")
    results = collect_rows(run_sql(load_sql_definition("outer_join_trace"), rough_dir))
    return {row[:4]: (orders.get(row[:2]), customers.get(row[2:4])) for row in results}


def parse_messages(messages_df) -> dict[tuple, tuple[str, dict]]:
    rows = collect_rows(messages_df)
    assert len({row[3:] for row in rows}) == len(rows)
    return {row[3:]: (row[0], json.loads(row[1], parse_float=number)) for row in rows}


def number(text: str) -> float | Decimal:
    """Parse a JSON float, using Decimal for timestamps (ten integer digits) because they exceed double precision."""
    return Decimal(text) if text.index(".") == 10 else float(text)


def test_enriched_orders_are_flat_and_keyed_by_order(spark, rough_dir, outer_results):
    assert parse_messages(encode_customer_order(spark, rough_dir)) == {
        positions: (
            order["orderId"],
            {**order, "customerTier": customer["tier"] if customer else "Unknown"},
        )
        for positions, (order, customer) in outer_results.items()
        if order
    }


def test_outer_results_are_nested_and_keyed_by_customer(
    spark, rough_dir, outer_results
):
    assert parse_messages(encode_outer_result(spark, rough_dir)) == {
        positions: (
            (order or customer)["customerId"],
            {"order": order, "customer": customer},
        )
        for positions, (order, customer) in outer_results.items()
    }
