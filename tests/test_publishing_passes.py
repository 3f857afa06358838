"""Tests that publishing scans the source table once and never re-reads the output log, regardless of input."""

from threading import Thread

import pytest

from tests.builders import at, make_df
from tests.compare import assert_same_rows
from tests.traffic import counted
from timebraid.model import CUSTOMERS_TOPIC, ORDERS_TOPIC
from timebraid.plans.publishing import Publisher
from timebraid.session import configured, run_concurrently
from timebraid.sources.dataset import SCHEMAS
from timebraid.sources.tables import AppendTable
from timebraid.sources.topics import FolderTopics

OUTBOX = SCHEMAS["order_outbox"]
ROSTER = SCHEMAS["customer_roster"]

# Synthetic edge cases: a duplicate sequence number, empty strings, nulls and an infinite amount.
COMPLETE_ROWS = [
    (1, "", "", 0.0, at(0)),
    (2, "C", "P", 1.0, at(1)),
    (2, "D", "P", 1.0, at(1)),
    (3, "C", "P", 1.0, None),
]
INCOMPLETE_ROWS = [
    (1, None, "P", 1.0, at(0)),
    (4, "C", None, 1.0, at(0)),
    (5, "C", "P", float("inf"), at(0)),
    (None,) * 5,
]


@pytest.fixture
def publisher(home) -> Publisher:
    return Publisher(FolderTopics(home / "topics"), home / "incomplete")


def test_quarantine_and_offset_tracking_add_no_extra_scans(spark, home, publisher):
    rows = [(n, "C" if n % 100 else None, "P", 1.0, at(n)) for n in range(2_000)]
    outbox_df = (home / "outbox").write(make_df(spark, rows, OUTBOX))
    with counted(spark) as metrics:
        assert publisher.orders(outbox_df, "all") == 1_980
    # One scan of the outbox, plus three of the messages to assign offsets.
    assert len(rows) <= metrics.read <= 4 * len(rows)


@pytest.mark.parametrize("complete", [[], COMPLETE_ROWS])
@pytest.mark.parametrize("incomplete", [[], INCOMPLETE_ROWS])
def test_edge_case_rows_are_published_or_quarantined_exactly_once(
    spark, publisher, complete, incomplete
):
    assert publisher.orders(
        make_df(spark, (complete + incomplete) * 2, OUTBOX), "all"
    ) == len(complete)
    published_df = (
        publisher.topics.open(ORDERS_TOPIC).read().select("msg_key", "record_ts")
    )
    assert_same_rows(published_df, [(f"ORD{row[0]:06d}", row[-1]) for row in complete])
    assert_same_rows(
        AppendTable(publisher.quarantine / "orders", OUTBOX).read(), incomplete
    )


def test_quarantined_rows_are_unmodified(spark, publisher):
    publisher.rotation(
        make_df(spark, [(None, "SILVER", at(0)), ("A", "SILVER", at(0))], ROSTER),
        at(9),
        "all",
    )
    assert_same_rows(
        AppendTable(publisher.quarantine / "rotation", ROSTER).read(),
        [(None, "SILVER", at(0))],
    )
    assert_same_rows(
        publisher.topics.open(CUSTOMERS_TOPIC).read().select("msg_key"), [("A",)]
    )


def test_concurrent_publish_does_not_block_on_caller_config_context(spark, publisher):
    outbox_df = make_df(spark, COMPLETE_ROWS, OUTBOX)
    published_counts = []

    def publish():
        with configured(spark, {}):
            published_counts.extend(
                run_concurrently(spark, lambda: publisher.orders(outbox_df, "all"))
            )

    caller_thread = Thread(target=publish, daemon=True)
    caller_thread.start()
    caller_thread.join(120)
    assert published_counts == [len(COMPLETE_ROWS)]
