"""Tests that a multi-join backfill matches individual backfills and reads no more rows than its most inclusive joins."""

from functools import partial

import pytest

from tests.builders import at, customer, envelopes, make_logs, order
from tests.compare import assert_same_rows, collect_rows
from tests.traffic import counted
from timebraid.joins import JOINS, TABLE_LEFT, WINDOW_INNER, WINDOW_LEFT, WINDOW_OUTER
from timebraid.model import ENVELOPE_COLUMNS, ORDERS_TOPIC
from timebraid.operators.window_join import window_join
from timebraid.plans.backfill import backfill, open_backfilled_log
from timebraid.session import run_concurrently
from timebraid.sources.dataset import Dataset
from timebraid.sources.logs import (
    PAYLOAD_COLUMNS,
    REJECT_SCHEMA,
    split_valid_and_rejected,
    build_join_sides,
)
from timebraid.sources.tables import VersionedTable


@pytest.fixture
def odd_logs(spark):
    """Build synthetic logs with duplicate rows and IDs, empty strings, and null keys, payloads, offsets and timestamps."""
    changes = [
        customer("A", "GOLD", 0),
        customer("A", "Unknown", 5),
        customer("", "", 0),
        customer("C", "GOLD", 0),
    ]
    orders = [
        order("1", "A", 10),
        order("1", "A", 99),
        order("", "", 0),
        order("2", "B", 0),
    ]
    rows = envelopes(changes + orders)
    rows_with_nulls = [
        (*row[:index], None, *row[index + 1 :])
        for row in rows
        for index in (2, 3, 4, 5)
    ]
    return make_logs(
        spark,
        [*rows, *rows, *rows_with_nulls, (ORDERS_TOPIC, 1, 0, "3", "{", at(0), at(0))],
    )


def test_derived_joins_read_no_additional_rows(spark, rough_dir, home):
    logs = Dataset(spark, rough_dir).logs()
    with counted(spark) as baseline_metrics:
        backfill(logs, home / "widest", [WINDOW_OUTER.name, TABLE_LEFT.name])
    with counted(spark) as all_joins_metrics:
        backfill(logs, home / "all")
    assert 0 < all_joins_metrics.read == baseline_metrics.read


def test_quarantine_reads_only_rejected_rows(spark, rough_dir, home):
    logs = Dataset(spark, rough_dir).logs()
    with counted(spark) as metrics:
        backfill(logs, home, [])
    rejected_rows = collect_rows(
        logs.decoded().where("reason is not null").select(*ENVELOPE_COLUMNS, "reason")
    )
    assert rejected_rows and metrics.read == logs.envelopes().count() + len(
        rejected_rows
    )
    assert_same_rows(
        VersionedTable(home / "rejects", REJECT_SCHEMA).read(), rejected_rows
    )


def test_storing_rejects_separately_preserves_edge_case_rows(odd_logs):
    valid_df, rejected_df, rejected_count = split_valid_and_rejected(
        odd_logs.decoded(), *PAYLOAD_COLUMNS, apart=True
    )
    expected_valid_df, expected_rejected_df, _ = split_valid_and_rejected(
        odd_logs.decoded(), *PAYLOAD_COLUMNS
    )
    assert_same_rows(valid_df, collect_rows(expected_valid_df))
    assert_same_rows(rejected_df, collect_rows(expected_rejected_df))
    assert 0 < rejected_count == rejected_df.count()


def test_result_is_serialized_once_for_inner_and_left_joins(odd_logs, capsys):
    joined_df = window_join(
        *build_join_sides(odd_logs.records(*PAYLOAD_COLUMNS), "record_ts"),
        "customer_id",
        how="left"
    )
    to_json_counts = []
    for derived_joins in ([], [WINDOW_INNER]):
        WINDOW_LEFT.messages(joined_df, narrower=derived_joins).explain()
        to_json_counts.append(capsys.readouterr().out.count("StructsToJson"))
    assert 0 < to_json_counts[0] == to_json_counts[1]


def test_combined_backfill_matches_individual_backfills(spark, odd_logs, home):
    run_concurrently(
        spark, *(partial(backfill, odd_logs, home / name, [name]) for name in JOINS)
    )
    for join_names in (list(JOINS), [WINDOW_INNER.name, WINDOW_OUTER.name]):
        backfill(odd_logs, home / "together", join_names)
        for name in JOINS:
            expected = collect_rows(open_backfilled_log(home / name, name).read())
            assert expected
            assert_same_rows(
                open_backfilled_log(home / "together", name).read(), expected
            )


def test_rerun_truncates_logs_with_no_results(spark, home):
    def backfill_and_count(*records) -> list[int]:
        backfill(make_logs(spark, envelopes(list(records))), home)
        return [open_backfilled_log(home, name).read().count() for name in JOINS]

    assert backfill_and_count(customer("A", "GOLD", 0), order("1", "A", 0)) == [
        1,
        1,
        1,
        1,
        1,
    ]
    assert backfill_and_count(order("1", "A", 0)) == [0, 1, 1, 0, 1]
    assert backfill_and_count() == [0, 0, 0, 0, 0]
