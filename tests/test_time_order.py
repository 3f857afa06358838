"""Time-ordered processing computes stream time without a sort and produces the same results."""

from dataclasses import replace

import pytest
from pyspark.sql.functions import col, lit

from tests.builders import at, customer, envelopes, make_df, make_logs, order
from tests.compare import assert_same_rows, collect_rows
from tests.traffic import counted
from timebraid.joins import WINDOW_OUTER
from timebraid.operators.stream_time import with_stream_time
from timebraid.sources.logs import PAYLOAD_COLUMNS
from timebraid.streaming.window_joins import WindowJoinJob


@pytest.mark.parametrize("per", [[], ["key"]])
def test_stream_time_avoids_shuffle_for_time_ordered_input(spark, per):
    timestamps = [None, at(0), at(0), at(7)]
    df = make_df(
        spark,
        [(key, time) for key in (None, "", "A") for time in timestamps],
        "key string, time timestamp",
    )
    df = df.withColumn("arrival", col("time"))
    with counted(spark) as metrics:
        result_rows = collect_rows(with_stream_time(df, "time", ["time"], per))
    assert metrics.shuffled == 0
    assert_same_rows(with_stream_time(df, "time", ["arrival"], per), result_rows)


@pytest.mark.parametrize(
    "arrival, lags", [("time", [0, 3, None]), ("turn", [0, 7, None])]
)
def test_stream_time_advances_from_start_value(spark, arrival, lags):
    df = make_df(spark, [(0, 9), (1, 2), (2, None)], "turn bigint, time bigint")
    result_df = with_stream_time(df, "time", [arrival], start=lit(5))
    assert_same_rows(result_df.select("turn", "lag_us"), list(enumerate(lags)))


def test_time_ordered_micro_batch_skips_sort_and_copy(spark, deployment):
    events = [
        order(str(n), f"C{n}", n) if n % 2 else customer(f"C{n + 1}", "GOLD", n)
        for n in range(1_000)
    ]
    records_df = make_logs(spark, envelopes(events)).records(*PAYLOAD_COLUMNS)
    job = WindowJoinJob(deployment, WINDOW_OUTER, in_time_order=True)
    with counted(spark) as metrics:
        job.process(records_df, 0)
    assert len(events) <= metrics.read <= 6 * len(events)
    assert job.output.read().count() == len(events) / 2


def test_time_ordered_and_arrival_ordered_jobs_agree_on_edge_case_batches(
    spark, deployment
):
    # Synthetic edge cases: every row duplicated, a repeated ID, empty strings, and null offsets, keys, payloads and timestamps.
    batches = [
        [],
        [
            order("1", "A", 0),
            order("1", "", 0),
            customer("C", "GOLD", 20),
            order("2", "C", 20),
        ],
        [
            customer("A", "", 10),
            customer("", "too late", 9.999999),
            customer("D", "GOLD", 31),
        ],
    ]
    time_ordered_job = WindowJoinJob(deployment, WINDOW_OUTER, in_time_order=True)
    arrival_ordered_job = WindowJoinJob(
        deployment, replace(WINDOW_OUTER, name="by-arrival")
    )
    for batch_id, events in enumerate(batches):
        rows = envelopes([replace(event, arrival=event.time) for event in events])
        rows_with_nulls = [
            (*row[:index], None, *row[index + 1 :])
            for row in rows
            for index in (2, 3, 4, 5)
        ]
        records_df = make_logs(spark, [*rows, *rows, *rows_with_nulls]).records(
            *PAYLOAD_COLUMNS
        )
        for job in (time_ordered_job, arrival_ordered_job):
            job.process(records_df, batch_id)
        assert_same_rows(
            time_ordered_job.buffer.read(),
            collect_rows(arrival_ordered_job.buffer.read()),
        )
    assert_same_rows(
        time_ordered_job.output.read(), collect_rows(arrival_ordered_job.output.read())
    )
    assert_same_rows(
        time_ordered_job.late.read(), collect_rows(arrival_ordered_job.late.read())
    )
    assert_same_rows(time_ordered_job.late.read().select("tier"), [("too late",)] * 4)
