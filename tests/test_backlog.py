"""Tests for splitting a backlog batch into steps: scan counts and step assignment of edge-case records."""

import pytest

from tests.builders import at, make_df
from tests.compare import assert_same_rows
from tests.traffic import counted
from timebraid.model import ENVELOPE_SCHEMA
from timebraid.streaming.backlog import Backlog

BACKLOG_SCHEMA = f"{ENVELOPE_SCHEMA}, is_order boolean"


def record(
    offset: int | None, arrival_time: float | None, is_order: bool = True
) -> tuple:
    """Build a synthetic backlog record."""
    return (
        "topic",
        0,
        offset,
        None,
        None,
        at(0),
        None if arrival_time is None else at(arrival_time),
        is_order,
    )


@pytest.mark.parametrize("per_instant", [1, 9_000])
@pytest.mark.parametrize("options, passes", [({}, 4), ({"is_first": True}, 3)])
def test_batch_is_split_into_steps_with_single_write_pass(
    spark, home, per_instant, options, passes
):
    offsets = [i * 7 % 9_000 for i in range(9_000)]
    batch_df = (home / "lot").write(
        make_df(
            spark,
            [record(offset, offset // per_instant) for offset in offsets],
            BACKLOG_SCHEMA,
        )
    )
    with counted(spark) as metrics:
        steps = Backlog(home, 4_000, "arrival_ts")._cut(batch_df, **options)
    assert 9_000 <= metrics.read < (passes + 0.5) * 9_000
    assert steps.names() == [f"step={step:012d}" for step in range(3)]
    assert_same_rows(
        steps.read("log_offset bigint, step int"),
        [(offset, offset // 4_000) for offset in offsets],
    )


@pytest.mark.parametrize(
    "size, limit", [(0, 5), (600, 600), (600, 599), (600, 47), (6, 1)]
)
def test_first_batch_of_any_size_sorts_nulls_first_and_counts_duplicates(
    spark, home, size, limit
):
    sorted_rows = [
        record(offset, arrival_time, is_order)
        for arrival_time in (None, 0, 1)
        for is_order in (False, True)
        for offset in (None, *range(49))
        for _ in range(2)
    ][:size]
    steps = Backlog(home, limit, "arrival_ts")._cut(
        make_df(spark, sorted_rows[::-1], BACKLOG_SCHEMA), is_first=True
    )
    expected = [(*row[:-1], i // limit) for i, row in enumerate(sorted_rows)]
    assert len(steps.names()) == -(-size // limit)
    assert_same_rows(steps.read(f"{ENVELOPE_SCHEMA}, step int"), expected)
