"""Tests for publishing and re-keying: message contents, partition assignment and offsets."""

import json
import math
from collections import defaultdict
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql.functions import lit, raise_error

from tests.builders import DAY_S, at, make_df
from tests.compare import assert_same_rows, collect_rows
from timebraid.model import (
    ARRIVAL_ORDER,
    CUSTOMERS_TOPIC,
    ENVELOPE_SCHEMA,
    ORDERS_TOPIC,
)
from timebraid.plans.ingest import rekey_by_customer, write_rekeyed_log
from timebraid.plans.publishing import (
    Publisher,
    PublishError,
    publish_customers,
    publish_orders,
    seed_and_update_customers,
)
from timebraid.sources.dataset import SCHEMAS, Dataset
from timebraid.sources.logs import Quarantine
from timebraid.sources.tables import AppendTable
from timebraid.sources.topics import FolderTopics


@pytest.fixture
def publisher(home) -> Publisher:
    return Publisher(FolderTopics(home / "topics"), home / "incomplete")


def wire_time(ts) -> str:
    return f"{int(ts.replace(microsecond=0).timestamp()) + Decimal(ts.microsecond) / 10**6:.9f}"


def numbered(
    keys: list[str], partition_by_key: dict[str, int]
) -> list[tuple[int, int, int]]:
    """Return each message's per-key sequence number, partition and offset, given the keys in send order."""
    key_counts = defaultdict(int)
    next_offsets = defaultdict(int)
    positions = []
    for key in keys:
        key_counts[key] += 1
        positions.append(
            (
                key_counts[key],
                partition_by_key[key],
                next_offsets[partition_by_key[key]],
            )
        )
        next_offsets[partition_by_key[key]] += 1
    return positions


def test_complete_orders_round_trip_in_sequence_order(spark, rough_dir):
    outbox = {
        row[0]: row
        for row in collect_rows(Dataset(spark, rough_dir).table("order_outbox"))
    }
    orders = [
        row
        for _, row in sorted(outbox.items())
        if None not in row and math.isfinite(row[3])
    ]
    actual = collect_rows(publish_orders(spark, rough_dir))
    keys = [f"ORD{row[0]:06d}" for row in orders]
    partition_by_key = {row[0]: row[2] for row in actual}
    expected = [
        (key, ORDERS_TOPIC, *position[1:], key, *row[1:4], wire_time(row[4]))
        for key, position, row in zip(keys, numbered(keys, partition_by_key), orders)
    ]
    assert sorted(actual) == sorted(expected)
    assert set(partition_by_key.values()) == set(range(12))


def test_tier_changes_preserve_sequence_order_per_customer(spark, rough_dir):
    changes = sorted(
        {
            row
            for row in collect_rows(Dataset(spark, rough_dir).table("tier_outbox"))
            if None not in row
        }
    )
    actual = collect_rows(publish_customers(spark, rough_dir))
    partition_by_key = {row[0]: row[3] for row in actual}
    expected = [
        (key, position[0], CUSTOMERS_TOPIC, *position[1:], key, tier, wire_time(time))
        for position, (_, key, tier, time) in zip(
            numbered([row[1] for row in changes], partition_by_key), changes
        )
    ]
    assert_same_rows(actual, expected)
    assert set(partition_by_key.values()) <= set(range(8))


def test_new_part_continues_offsets_and_duplicate_part_is_skipped(spark, publisher):
    for part, order_seqs in (("a", range(20)), ("b", range(20, 50)), ("a", range(20))):
        outbox_df = make_df(
            spark,
            [(n, "C", "P", 1.0, at(n)) for n in order_seqs],
            SCHEMAS["order_outbox"],
        )
        publisher.orders(outbox_df, part, topic="replica", partitions=3)
    log = collect_rows(publisher.topics.open("replica").read().orderBy("msg_key"))
    keys = [row[3] for row in log]
    assert keys == [f"ORD{n:06d}" for n in range(50)]
    assert [(1, *row[1:3]) for row in log] == numbered(
        keys, {row[3]: row[1] for row in log}
    )
    assert {row[:2] for row in log} == {("replica", 0), ("replica", 1), ("replica", 2)}
    assert list(json.loads(log[0][4])) == [
        "orderId",
        "customerId",
        "productId",
        "amount",
        "timestamp",
    ]


def test_part_names_are_scoped_by_source_and_duplicates_are_logged(
    spark, publisher, caplog
):
    roster_df = make_df(
        spark, [("A", "GOLD", at(0)), ("B", None, at(0))], SCHEMAS["customer_roster"]
    )
    published_counts = [
        publisher.roster(roster_df, "w1"),
        publisher.rotation(roster_df, at(1), "w1"),
        publisher.roster(roster_df, "w1"),
    ]
    assert published_counts == [1, 2, None]
    assert "Skipped part roster-w1" in caplog.text
    with pytest.raises(PublishError, match="has 8 partitions"):
        publisher.roster(roster_df, "w2", partitions=3)


def test_publish_scans_only_externally_appended_parts_for_offsets(spark, publisher):
    roster_df = make_df(spark, [("A", "GOLD", at(0))], SCHEMAS["customer_roster"])
    topic = publisher.topics.open(CUSTOMERS_TOPIC)
    topic.append(
        make_df(
            spark, [(CUSTOMERS_TOPIC, 0, 40, "A", None, at(0), at(0))], ENVELOPE_SCHEMA
        ),
        "mirrored",
    )
    publisher.roster(roster_df, "a", partitions=1)
    for file in Path(topic.part("roster-a").path).glob("*.parquet"):
        # Deliberately corrupt the file so that any read of this part fails.
        file.write_bytes(b"unreadable")
    publisher.roster(roster_df, "b", partitions=1)
    assert collect_rows(topic.part("roster-b").read("log_offset bigint")) == [(42,)]


def test_seed_changes_and_rotation_are_appended_to_one_log_in_order(spark, rough_dir):
    roster, outbox = (
        collect_rows(Dataset(spark, rough_dir).table(name))
        for name in ("customer_roster", "tier_outbox")
    )
    next_tier = {"BRONZE": "SILVER", "SILVER": "GOLD"}
    messages = [(1, *row) for row in roster if None not in row]
    messages += [
        (2, *row[1:]) for row in sorted({row for row in outbox if None not in row})
    ]
    messages += [
        (3, key, next_tier.get(tier, "BRONZE"), at(7 * DAY_S))
        for key, tier, _ in roster
    ]

    log = sorted(
        collect_rows(seed_and_update_customers(spark, rough_dir)),
        key=lambda row: (row[2], row[4]),
    )
    partition_by_key = {row[0]: row[3] for row in log}
    positions = numbered([row[1] for row in messages], partition_by_key)
    expected = [
        (key, position[0], phase, tier, time)
        for (phase, key, tier, time), position in zip(messages, positions)
    ]
    assert_same_rows([(*row[:3], *row[5:]) for row in log], expected)
    assert [(row[1], *row[3:5]) for row in log] == numbered(
        [row[0] for row in log], partition_by_key
    )


def test_incomplete_rows_are_quarantined(spark, publisher):
    incomplete = [(1, None, "GOLD", at(0)), (2, "C", None, at(0))]
    publisher.tier_changes(
        make_df(spark, [*incomplete * 2, (3, "", "", at(0))], SCHEMAS["tier_outbox"]),
        "a",
    )
    assert_same_rows(
        AppendTable(publisher.quarantine / "changes", SCHEMAS["tier_outbox"]).read(),
        incomplete,
    )
    assert publisher.topics.open(CUSTOMERS_TOPIC).read().count() == 1


def test_failed_write_raises_and_publishes_no_messages(spark, publisher):
    roster_df = spark.range(4).select(
        lit("C").alias("customer_id"), raise_error("full").cast("string").alias("tier")
    )
    with pytest.raises(PublishError, match=CUSTOMERS_TOPIC):
        publisher.rotation(roster_df, at(0), "a")
    assert publisher.topics.open(CUSTOMERS_TOPIC).read().isEmpty()


def test_rekeying_preserves_arrival_order_within_each_new_partition(spark, rough_dir):
    columns = (
        "topic",
        "log_partition",
        "log_offset",
        "msg_key",
        "customer_id",
        "record_ts",
    )
    records = collect_rows(
        Dataset(spark, rough_dir)
        .logs()
        .records(*columns)
        .orderBy(*ARRIVAL_ORDER)
        .select(*columns)
    )
    actual = collect_rows(rekey_by_customer(spark, rough_dir))
    positions = numbered(
        [row[4] for row in records], {row[4]: row[7] for row in actual}
    )
    assert_same_rows(
        actual, [(*row, *position) for row, position in zip(records, positions)]
    )


def test_rekeying_writes_every_payload_to_log_or_quarantine(spark, rough_dir, home):
    logs = Dataset(spark, rough_dir).logs()
    log_df = write_rekeyed_log(logs, home)
    rejected_df = Quarantine(home / "rejects").read()
    assert not rejected_df.isEmpty()
    assert_same_rows(
        log_df.select("msg_value").union(rejected_df.select("msg_value")),
        logs.envelopes().select("msg_value"),
    )
