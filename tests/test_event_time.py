"""Tests for stream time, lateness and anchored windows."""

import random
from collections import defaultdict
from datetime import timedelta

import pytest

from tests.builders import at, make_df
from tests.compare import assert_same_rows, collect_rows
from timebraid import anchored_windows, is_late, with_stream_time
from timebraid.model import ARRIVAL_ORDER
from timebraid.operators import anchored
from timebraid.plans.lateness import window_join_lenient_lateness, write_by_lateness
from timebraid.sources.dataset import Dataset

SCHEMA = "key string, arrival int, time timestamp"
SECOND = timedelta(seconds=1)


def make_single_key_df(spark, event_times):
    return make_df(
        spark,
        [("k", arrival, at(time)) for arrival, time in enumerate(event_times)],
        SCHEMA,
    )


def test_record_exactly_one_window_behind_stream_time_is_not_late(spark):
    stream_time_df = with_stream_time(
        make_single_key_df(spark, [20, 15, 10, 9.999999, 21]), "time", ["arrival"]
    )
    actual = stream_time_df.orderBy("arrival").select(
        "stream_ts", is_late(), is_late(grace=SECOND)
    )
    assert collect_rows(actual) == [
        *[(at(20), False, False)] * 3,
        (at(20), True, False),
        (at(21), False, False),
    ]


@pytest.mark.parametrize(
    "size, grace, anchors", [(5, 0, [0, 0, 0, 0, 6]), (4, 1, [0, 0, 5, 0, 5])]
)
def test_larger_window_is_not_equivalent_to_grace_period(spark, size, grace, anchors):
    events_df = make_single_key_df(spark, [0, 2, 5, 3, 6, 3])
    windowed_df = anchored_windows(
        events_df, "key", "time", ["arrival"], size * SECOND, grace * SECOND
    )
    assert collect_rows(windowed_df.orderBy("arrival").select("anchor_ts")) == [
        *((at(a),) for a in anchors),
        (None,),
    ]


@pytest.mark.parametrize(
    "size, grace, fan_in", [(4, 1, 64), (3, 9, 3), (150, 0, 4), (0, 2, 64)]
)
def test_anchored_windows_match_sequential_reference(
    spark, monkeypatch, size, grace, fan_in
):
    """The hot key has no inactivity gaps, so each window's start depends on all previous windows."""
    monkeypatch.setattr(anchored, "FAN_IN", fan_in)
    rng, size, grace = random.Random(size), size * SECOND, grace * SECOND
    rows = [
        (
            rng.choice(["hot"] * 8 + ["warm"] * 3 + [f"k{rng.randrange(20)}", None]),
            arrival,
            time,
        )
        for arrival in range(1_200)
        for time in [
            (
                at(arrival * 0.5 - rng.choice([0] * 6 + [1, 3, 5, 12]))
                if rng.random() < 0.99
                else None
            )
        ]
    ]

    expected = []
    anchors = defaultdict(list)
    stream_time_by_key = {}
    for key, arrival, time in rows:
        outcome = ("dropped", None)
        if key and time:
            stream_ts = stream_time_by_key[key] = max(
                time, stream_time_by_key.get(key, time)
            )
            if not anchors[key] or time > anchors[key][-1] + size:
                anchors[key].append(time)
                outcome = ("opened", time)
            elif matches := [
                a
                for a in anchors[key]
                if a <= time <= a + size and stream_ts <= a + size + grace
            ]:
                outcome = ("joined", *matches)
        expected.append((key, arrival, time, *outcome))

    assert_same_rows(
        anchored_windows(
            make_df(spark, rows, SCHEMA), "key", "time", ["arrival"], size, grace
        ),
        expected,
    )


def test_write_partitions_by_lateness_and_preserves_envelopes(spark, rough_dir, home):
    logs = Dataset(spark, rough_dir).logs()
    partitioned_df = write_by_lateness(logs, home)
    assert home.names() == ["timing=late", "timing=on_time"]
    envelope_columns = logs.envelopes().columns
    assert_same_rows(
        partitioned_df.select(*envelope_columns),
        logs.records(*envelope_columns).select(*envelope_columns),
    )


def test_lenient_join_matches_sequential_reference(spark, rough_dir):
    window = 10 * SECOND
    records = (
        Dataset(spark, rough_dir)
        .logs()
        .records()
        .orderBy(*ARRIVAL_ORDER)
        .toArrow()
        .to_pylist()
    )

    def make_result(late, *joined_rows):
        positions = {
            row["is_order"]: (row["log_partition"], row["log_offset"])
            for row in joined_rows
        }
        return (
            *positions.get(True, (None, None)),
            *positions.get(False, (None, None)),
            late,
        )

    expected, buffered, unmatched, stream_ts = [], [], [], records[0]["record_ts"]
    for record in records:
        stream_ts = max(stream_ts, record["record_ts"])
        expected += [
            make_result(False, other)
            for other in unmatched
            if stream_ts - other["record_ts"] > window
        ]
        unmatched = [
            other for other in unmatched if stream_ts - other["record_ts"] <= window
        ]
        buffered = [
            other for other in buffered if stream_ts - other["record_ts"] <= 2 * window
        ]
        matches = [
            other
            for other in buffered
            if (other["customer_id"], other["is_order"])
            == (record["customer_id"], not record["is_order"])
            and abs(other["record_ts"] - record["record_ts"]) <= window
        ]
        late = stream_ts - record["record_ts"] > window
        expected += [make_result(late, record, other) for other in matches]
        unmatched = [other for other in unmatched if other not in matches]
        if not matches and late:
            expected.append(make_result(True, record))
        elif not matches:
            unmatched.append(record)
        buffered.append(record)
    expected += [make_result(False, other) for other in unmatched]

    actual = window_join_lenient_lateness(spark, rough_dir)
    assert_same_rows(actual.select(*actual.columns[:4], "late"), expected)
    assert any(None not in row and row[-1] for row in expected)
