"""Tests for the batch join operators, using a worked example and a nested-loop reference join."""

import random
from collections import namedtuple
from datetime import timedelta

import pytest
from pyspark.sql.functions import array, col, count, create_map, lit

from tests.builders import at, make_df
from tests.compare import assert_same_rows, collect_rows
from timebraid import (
    Side,
    Trial,
    bitemporal_join,
    count_between,
    count_of,
    keep_latest,
    match_counts,
    max_of,
    nearest_join,
    sum_of,
    table_join,
    window_aggregate,
    window_join,
)

Event = namedtuple("Event", "id region key time known")
SCHEMA = "id bigint, region int, key string, time timestamp, known bigint"
JOIN_KEYS = ["region", "key"]
SECOND = timedelta(seconds=1)
BEFORE_THE_EPOCH = -1_704_067_260


@pytest.fixture(scope="module")
def example(spark) -> tuple[Side, Side]:
    schema = "id string, customer string, time timestamp"
    orders = [
        ("o1", "A", 2),
        ("o2", "C", 4),
        ("o3", "A", 10),
        ("o4", "B", 11),
        ("o5", "A", 26),
    ]
    changes = [("c1", "A", 0), ("c2", "B", 0), ("c3", "A", 15), ("c4", "B", 40)]
    return tuple(
        Side(
            make_df(spark, [(*row[:2], at(row[2])) for row in rows], schema),
            name,
            "time",
        )
        for name, rows in (("left", orders), ("right", changes))
    )


@pytest.fixture(scope="module")
def events() -> tuple[list[Event], list[Event]]:
    """Generate dense events around the epoch, with a hot key, timestamp ties, and null keys and timestamps."""
    rng = random.Random(11)

    def make_event(event_id: int) -> Event:
        time = at(BEFORE_THE_EPOCH + rng.randrange(400)) + timedelta(
            microseconds=rng.choice([0, 0, 0, 1])
        )
        key = rng.choice(["hot"] * 6 + ["a", "b", "", None])
        known_at = rng.randrange(-20, 20) * 10**11
        return Event(
            event_id,
            rng.choice([1, 1, 1, 2]),
            key,
            None if rng.random() < 0.03 else time,
            known_at,
        )

    return [make_event(event_id) for event_id in range(400)], [
        make_event(event_id) for event_id in range(150)
    ]


@pytest.fixture(scope="module")
def sides(spark, events) -> tuple[Side, Side]:
    left_df, right_df = (make_df(spark, rows, SCHEMA) for rows in events)
    return Side(left_df, "left", "time", ["id"]), Side(
        right_df, "right", "time", ["id"]
    )


def find_matching_events(
    event: Event, candidates: list[Event], start=timedelta.min, end=timedelta.max
) -> list[Event]:
    return [
        candidate
        for candidate in candidates
        if None not in (event.key, event.time, candidate.time)
        and (event.region, event.key) == (candidate.region, candidate.key)
        and start <= candidate.time - event.time <= end
    ]


def latest_id(candidates: list[Event]) -> int | None:
    return max(((event.time, event.id) for event in candidates), default=(None, None))[
        1
    ]


def ids(joined_df):
    return joined_df.select(
        col("left.id").alias("left"), col("right.id").alias("right")
    )


def test_window_join_on_example_data(example):
    inner = [("o1", "c1"), ("o3", "c1"), ("o3", "c3")]
    left = [*inner, ("o2", None), ("o4", None), ("o5", None)]
    for how, expected in (
        ("inner", inner),
        ("left", left),
        ("outer", [*left, (None, "c2"), (None, "c4")]),
    ):
        assert_same_rows(ids(window_join(*example, "customer", how=how)), expected)


def test_table_join_on_example_data(example):
    inner = [("o1", "c1"), ("o3", "c1"), ("o4", "c2"), ("o5", "c3")]
    assert_same_rows(ids(table_join(*example, "customer")), inner)
    assert_same_rows(
        ids(table_join(*example, "customer", "left")), [*inner, ("o2", None)]
    )


@pytest.mark.parametrize("seconds, salts", [(0, 1), (2, 1), (45, 1), (150, 1), (2, 4)])
def test_outer_window_join(sides, events, seconds, salts):
    """With the larger windows, the hot key's buckets become oversized, first on the left and then on both sides."""
    (left_events, right_events), within = events, seconds * SECOND
    expected = [
        (a.id, b.id)
        for a in left_events
        for b in find_matching_events(a, right_events, -within, within)
    ]
    expected += [
        (a.id, None)
        for a in left_events
        if not find_matching_events(a, right_events, -within, within)
    ]
    expected += [
        (None, b.id)
        for b in right_events
        if not find_matching_events(b, left_events, -within, within)
    ]
    assert_same_rows(
        ids(window_join(*sides, JOIN_KEYS, within, "outer", salts=salts)), expected
    )


def test_table_join(sides, events):
    left_events, right_events = events
    expected = [
        (a.id, latest_id(find_matching_events(a, right_events, end=0 * SECOND)))
        for a in left_events
    ]
    assert_same_rows(ids(table_join(*sides, JOIN_KEYS, "left")), expected)


def test_bitemporal_join(sides, events):
    left_events, right_events = events
    visible = {
        a.id: [
            b
            for b in find_matching_events(a, right_events, end=0 * SECOND)
            if b.known <= a.known
        ]
        for a in left_events
    }
    expected = [
        (event_id, latest_id(candidates)) for event_id, candidates in visible.items()
    ]
    assert_same_rows(
        ids(bitemporal_join(*sides, JOIN_KEYS, known_by="known", known_at="known")),
        expected,
    )


def test_nearest_join(sides, events):
    left_events, right_events = events

    def find_nearest_id(a):
        candidates = find_matching_events(a, right_events, -5 * SECOND, 5 * SECOND)
        return (
            min(candidates, key=lambda b: (abs(b.time - a.time), b.time, -b.id)).id
            if candidates
            else None
        )

    assert_same_rows(
        ids(nearest_join(*sides, JOIN_KEYS, 5 * SECOND)),
        [(a.id, find_nearest_id(a)) for a in left_events],
    )


@pytest.mark.parametrize("start, end", [(-10, 10), (0, 0), (-300, -1), (4, 30)])
def test_window_aggregate(sides, events, start, end):
    left_events, right_events = events
    start, end = start * SECOND, end * SECOND
    actual = window_aggregate(
        *sides,
        JOIN_KEYS,
        start,
        end,
        count=count_of(),
        total=sum_of("id"),
        top=max_of("id"),
    )
    matches = {
        a.id: [b.id for b in find_matching_events(a, right_events, start, end)]
        for a in left_events
    }
    expected = [
        (
            (a_id, len(b_ids), sum(b_ids), max(b_ids))
            if b_ids
            else (a_id, None, None, None)
        )
        for a_id, b_ids in matches.items()
    ]
    assert_same_rows(actual.select("id", "count", "total", "top"), expected)


def test_large_values_outside_window_do_not_affect_sum_precision(spark):
    rows = [(1, at(0), 1e300), (1, at(2), 0.25), (1, at(9), -1e300)]
    amounts_df = make_df(spark, rows, "key int, time timestamp, x double")
    probe = Side(
        make_df(spark, [(1, at(3))], "key int, time timestamp"), "left", "time"
    )
    actual = window_aggregate(
        probe,
        Side(amounts_df, "right", "time"),
        "key",
        -2 * SECOND,
        5 * SECOND,
        total=sum_of("x"),
    )
    assert collect_rows(actual.select("total")) == [(0.25,)]


def test_match_counts(sides, events):
    trials = [Trial(0 * SECOND), Trial(7 * SECOND), Trial(7 * SECOND, among="early")]
    flagged_sides = [
        side.with_rows(side.rows.withColumn("early", col("known") < 0))
        for side in sides
    ]
    expected = []
    for trial_index, (within, filter_column) in enumerate(trials):
        eligible = [
            [event for event in side if filter_column is None or event.known < 0]
            for side in events
        ]
        counts = [
            [
                len(find_matching_events(event, eligible[1 - n], -within, within))
                for event in eligible[n]
            ]
            for n in (0, 1)
        ]
        side_stats = [
            (
                len(side_counts) - side_counts.count(0),
                side_counts.count(0),
                len(side) - len(side_counts),
            )
            for side_counts, side in zip(counts, events)
        ]
        expected.append((trial_index, sum(counts[0]), *side_stats[0], *side_stats[1]))
    assert_same_rows(match_counts(*flagged_sides, JOIN_KEYS, trials), expected)


def test_count_between_bounds_are_inclusive(spark):
    ranges_df = make_df(
        spark, [(0, 0), (1, 2), (3, 30), (-9, 999)], "low bigint, high bigint"
    )
    points = Side(spark.range(0, 300, 3), "point", "id")
    counts_df = count_between(ranges_df, col("low"), col("high"), points, [], "points")
    assert_same_rows(counts_df, [(0, 0, 1), (1, 2, 0), (3, 30, 10), (-9, 999, 100)])


def test_keep_latest_orders_by_sequence_not_event_time(spark):
    changes_df = make_df(
        spark,
        [("C", "GOLD", 20, 0), ("C", None, 5, 1)],
        "key string, tier string, time int, offset int",
    )
    assert collect_rows(
        keep_latest(changes_df, "key", ["offset"], versions=count("*"))
    ) == [("C", None, 5, 1, 2)]


def test_joins_preserve_complex_type_payloads(example):
    payload = create_map(lit("tags"), array("id"))
    left, right = (
        side.with_rows(side.rows.withColumn("payload", payload)) for side in example
    )
    for joined_df in (
        window_join(left, right, "customer", how="outer"),
        table_join(left, right, "customer"),
    ):
        row = joined_df.where(col("left.id") == "o1").first()
        assert (row.left.payload, row.right.payload) == (
            {"tags": ["o1"]},
            {"tags": ["c1"]},
        )


def test_invalid_arguments_raise_value_error(example):
    with pytest.raises(ValueError, match="how must be"):
        table_join(*example, "customer", "outer")
    with pytest.raises(ValueError, match="must not be negative"):
        window_join(*example, "customer", -SECOND)
    with pytest.raises(ValueError, match="start must not"):
        window_aggregate(*example, "customer", SECOND, -SECOND, count=count_of())
