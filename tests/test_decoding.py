"""Tests for strict decoding and the wire format. The corrupted payloads are synthetic."""

import json
import math
import random
import re
from datetime import datetime, timedelta, timezone
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, struct

from tests.builders import EDGE_CASE_TEXTS, at, make_df
from tests.compare import assert_same_rows, collect_rows
from timebraid.functions import shop, wire
from timebraid.model import CUSTOMER_FORMAT, ENVELOPE_SCHEMA, ORDER_FORMAT
from timebraid.operators.decoding import decode, fail_on_invalid

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
RECORD_TS = at(77)


def order_with(
    timestamp: str = "1704067200.000000000",
    amount: str = "1.5",
    customer_id: str = '"C"',
) -> str:
    return f'{{"orderId":"O","customerId":{customer_id},"productId":"P","amount":{amount},"timestamp":{timestamp}}}'


def make_log_df(spark, payloads):
    return make_df(
        spark,
        [
            ("t", 3, n, "k", payload, RECORD_TS, RECORD_TS)
            for n, payload in enumerate(payloads)
        ],
        ENVELOPE_SCHEMA,
    )


def decoded(spark, payloads, *columns, record_format=ORDER_FORMAT) -> list[tuple]:
    return collect_rows(
        decode(make_log_df(spark, payloads), record_format)
        .orderBy("log_offset")
        .select(*columns)
    )


def test_rejected_records_get_first_applicable_reason(spark):
    valid = order_with()
    cases = {
        None: [
            valid,
            f" \r\n{valid}\t",
            valid.replace('"amount"', '"\\u0061mount"'),
            order_with(amount="-0"),
        ],
        "null_value": [None],
        "bad_json": [
            *[
                "",
                " ",
                "null",
                "7",
                '"text"',
                valid[:-1],
                f"[{valid}]",
                valid.replace('"', "'"),
                valid[:-1] + ",}",
            ],
            *[
                valid + suffix
                for suffix in (
                    " x",
                    valid,
                    "," + valid,
                    "]",
                    "] x",
                    ",0]",
                    "}",
                    "\x0c",
                    "/**/",
                )
            ],
            *[
                order_with(amount=number)
                for number in ("NaN", "Infinity", "01", "+1", ".5", "1.")
            ],
            *[
                order_with(customer_id=text)
                for text in ('"a\tb"', '"\\x41"', '"C","customerId":"C"')
            ],
            "﻿" + valid,
        ],
        "unknown_field": [
            valid.replace("customerId", "customerID"),
            valid[:-1] + ',"":null}',
            '{"other":1}',
        ],
        "missing_field": [
            "{}",
            order_with(customer_id="null"),
            order_with(amount="null", timestamp="null"),
        ],
        "bad_value": [
            *[
                order_with(customer_id=value)
                for value in ("7", "true", '["C"]', '{"id":"C"}')
            ],
            *[
                order_with(amount=value)
                for value in ('"1.5"', '"NaN"', "true", "[1]", "1e999", "9" * 400)
            ],
            *[
                order_with(value)
                for value in (
                    "null",
                    "true",
                    "[1]",
                    '{"timestamp":1}',
                    '"1704067200"',
                    '""',
                )
            ],
            *[
                order_with(value)
                for value in (
                    "-1",
                    "-0.0000001",
                    "253402300800",
                    "1704067200000",
                    "1e99",
                )
            ],
            *[
                order_with(f'"{text}"')
                for text in (
                    "2024-01-01T00:00:00",
                    "2024-01-01 00:00:00Z",
                    "2024-02-30T00:00:00Z",
                    "2023-02-29T00:00:00Z",
                    "2024-01-01T24:00:00Z",
                    "2024-01-01T00:00:60Z",
                    "2024-01-01T00:00:00.1234567891Z",
                    "2024-01-01T00:00:00+0100",
                    "2024-01-01T00:00:00Z\\n",
                    "1969-12-31T23:59:59Z",
                )
            ],
        ],
    }
    expected = [
        (payload, reason) for reason, payloads in cases.items() for payload in payloads
    ]
    assert (
        decoded(spark, [payload for payload, _ in expected], "msg_value", "reason")
        == expected
    )


def test_timestamps_are_truncated_to_microseconds(spark):
    cases = {
        "1704067200.123456789": at(0.123456),
        "1704067200.999999999": at(0.999999),
        "1704067200.99999999999999999999": at(0.999999),
        "1704067200." + "9" * 60: at(0.999999),
        "1.704067200999999999E9": at(0.999999),
        "17040672005e-1": at(0.5),
        "1704067200.5": at(0.5),
        "1704067200": at(0),
        "0": EPOCH,
        "0.000001999": EPOCH + timedelta(microseconds=1),
        "253402300799.999999999": datetime.max.replace(tzinfo=timezone.utc),
        '"2024-01-01T00:00:00Z"': at(0),
        '"2024-01-01T05:30:00.999999999+05:30"': at(0.999999),
        '"2024-02-29T00:00:00.1Z"': at(59 * 86_400 + 0.1),
        '"2023-12-31T20:30:01.5-03:30"': at(1.5),
    }
    actual = decoded(
        spark, map(order_with, cases), "payload_ts", "time_defaulted", "reason"
    )
    assert actual == [(timestamp, False, None) for timestamp in cases.values()]


def test_timestamp_field_matches_escaped_key_but_not_string_contents(spark):
    payloads = [
        order_with("1704067205").replace('"timestamp"', '"ti\\u006Destamp" '),
        order_with("1704067205", customer_id=json.dumps('"timestamp":1,"timestamp')),
    ]
    assert decoded(spark, payloads, "payload_ts") == [(at(5),), (at(5),)]


def test_missing_timestamp_defaults_to_record_timestamp(spark):
    columns = ("customer_id", "tier", "payload_ts", "time_defaulted")
    payloads = [
        '{"tier":"","customerId":" C "}',
        '{"customerId":"a,","tier":"timestamp"}',
    ]
    actual = decoded(spark, payloads, *columns, record_format=CUSTOMER_FORMAT)
    assert actual == [
        (" C ", "", RECORD_TS, True),
        ("a,", "timestamp", RECORD_TS, True),
    ]


def test_fuzzed_payloads_match_python_reference_decoder(spark):
    rng = random.Random(3)
    tokens = [*'{}[]",:.-+eE\\ \n019x', "null", '"a":1,', "\\u0041", ""]
    payloads = []
    for _ in range(4_000):
        text = order_with(
            rng.choice(["1704067200.123456789", "1704067200"]),
            rng.choice(["63.07101063877088", "-7"]),
        )
        for _edit in range(rng.choice([1, 1, 2])):
            position = rng.randrange(len(text) + 1)
            text = (
                text[:position]
                + rng.choice(tokens)
                + text[position + rng.choice([0, 0, 1, 3]) :]
            )
        payloads.append(text)
    actual = decoded(spark, payloads, "reason", *ORDER_FORMAT.columns, "payload_ts")
    for payload, (reason, *columns) in zip(payloads, actual, strict=True):
        assert (reason or tuple(columns)) == _decode_order(payload), payload


def test_strict_mode_error_identifies_invalid_record(spark):
    validated_df = fail_on_invalid(
        decode(make_log_df(spark, [order_with(), "{"]), ORDER_FORMAT)
    )
    with pytest.raises(
        PySparkException, match=r"\(bad_json\) in topic t, partition 3, offset 1"
    ):
        validated_df.count()


def test_encode_decode_round_trip_is_lossless(spark):
    amounts = [0.1 + 0.2, 5e-324, 1.7976931348623157e308, -12345678.9, 1e-7, 2e23]
    timestamps = [at(0), at(0.000001), EPOCH, EPOCH + timedelta(microseconds=1)]
    rows = [
        (text, text + "}", "0E-9}", amounts[n % 6], timestamps[n % 4])
        for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    schema = "order_id string, customer_id string, product_id string, amount double, payload_ts timestamp"
    orders_df = make_df(spark, rows, schema)
    payloads = [
        payload
        for (payload,) in collect_rows(
            orders_df.select(wire.encode(struct("*"), ORDER_FORMAT))
        )
    ]
    assert all(re.search(r',"timestamp":\d+\.\d{9}}$', payload) for payload in payloads)
    assert decoded(spark, payloads, *ORDER_FORMAT.columns, "payload_ts") == rows


def test_null_record_encodes_as_sql_null_and_as_json_null_when_nested(spark):
    schema = "customer struct<customer_id:string,tier:string,payload_ts:timestamp>"
    encoded = wire.encode(col("customer"), CUSTOMER_FORMAT)
    actual = make_df(spark, [(None,), (("C\x1f", "GOLD", at(0)),)], schema).select(
        encoded, wire.nest_json(customer=encoded)
    )
    payload = '{"customerId":"C\\u001F","tier":"GOLD","timestamp":1704067200.000000000}'
    assert_same_rows(
        actual, [(None, '{"customer":null}'), (payload, f'{{"customer":{payload}}}')]
    )


def test_order_ids_are_zero_padded_without_truncation(spark):
    counters = [0, 7, 99_999, 100_000, 12_345_678_901, -12]
    actual = make_df(spark, [(counter,) for counter in counters], "n bigint").select(
        shop.order_id(col("n"))
    )
    assert collect_rows(actual) == [(f"ORD{counter:06d}",) for counter in counters]


def _decode_order(payload: str) -> str | tuple:
    """Return an order's decoded column values or its rejection reason. Supports numeric timestamps only."""

    def reject(_):
        raise ValueError

    def require_unique_keys(pairs):
        return dict(pairs) if len(dict(pairs)) == len(pairs) else reject(pairs)

    def parse_number(literal):
        return (
            Decimal(literal)
            if len(literal.lower().partition("e")[2]) < 5
            else Decimal(float(literal))
        )

    try:
        fields = json.loads(
            payload,
            object_pairs_hook=require_unique_keys,
            parse_constant=reject,
            parse_int=parse_number,
            parse_float=parse_number,
        )
    except ValueError:
        return "bad_json"
    if not isinstance(fields, dict):
        return "bad_json"
    *id_values, amount = required = [
        fields.pop(field.name, None) for field in ORDER_FORMAT.members
    ]
    seconds = fields.pop("timestamp", Decimal(RECORD_TS.timestamp()))
    if fields:
        return "unknown_field"
    if None in required:
        return "missing_field"
    has_valid_types = all(isinstance(value, str) for value in id_values) and {
        type(amount),
        type(seconds),
    } == {Decimal}
    if not (
        has_valid_types and math.isfinite(amount) and 0 <= seconds < 253_402_300_800
    ):
        return "bad_value"
    return (
        *id_values,
        float(amount),
        EPOCH + timedelta(microseconds=math.floor(Fraction(seconds) * 10**6)),
    )
