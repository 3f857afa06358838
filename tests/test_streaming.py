"""Streaming jobs: output timing, state retention, startup and shutdown."""

import threading
import time
from collections import defaultdict

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col

from tests.builders import (
    DAY_S,
    at,
    customer,
    envelopes,
    make_df,
    make_logs,
    order,
    payload,
)
from tests.compare import assert_same_rows, collect_rows
from timebraid import Side, window_join
from timebraid.joins import TABLE_LEFT, WINDOW_LEFT, WINDOW_OUTER
from timebraid.model import ENVELOPE_SCHEMA, ORDERS_TOPIC, POSITION_COLUMNS
from timebraid.session import configured
from timebraid.sources.dataset import SCHEMAS, Dataset
from timebraid.sources.logs import pair_position_columns, build_join_sides
from timebraid.sources.tables import AppendTable
from timebraid.streaming.idle_input import (
    WATERMARKED_LEFT_JOIN,
    WatermarkJoinJob,
    stream_idle_input_release,
)
from timebraid.streaming.job import Deployment
from timebraid.streaming.monitors import RevenueJob
from timebraid.streaming.replay import Replay
from timebraid.streaming.table_joins import TableJoinJob
from timebraid.streaming.window_joins import WindowJoinJob


def tiers(job) -> list[tuple]:
    return sorted(collect_rows(job.results().select("order_id", "customer_tier")))


def test_emits_matches_immediately_and_unmatched_orders_on_window_close(
    deployment, send
):
    job = WindowJoinJob(deployment, WINDOW_LEFT)
    send(
        order("saved", "A", 0),
        order("missed", "B", 0),
        customer("C", "GOLD", 20),
        order("paired", "C", 20),
    )
    job.catch_up()
    assert tiers(job) == [("paired", "GOLD")]

    send(
        customer("A", "SILVER", 10),
        customer("B", "too late", 9.999999),
        customer("D", "GOLD", 31),
    )
    job.catch_up()
    assert tiers(job) == [
        ("missed", "Unknown"),
        ("paired", "GOLD"),
        ("saved", "SILVER"),
    ]
    assert_same_rows(job.buffer.read().select("customer_id"), [("C",), ("C",), ("D",)])
    assert_same_rows(job.late.read().select("tier"), [("too late",)])


def test_order_is_not_reported_unmatched_after_its_match_is_evicted(deployment, send):
    job = WindowJoinJob(deployment, WINDOW_LEFT)
    send(customer("A", "GOLD", 0), order("1", "A", 10), customer("B", "GOLD", 21))
    job.catch_up()
    job.finish()
    assert tiers(job) == [("1", "GOLD")]


def test_interrupted_micro_batch_resumes_on_restart(deployment, send):
    send(customer("A", "GOLD", 0), order("1", "A", 1))
    job = TableJoinJob(deployment)
    emit_called = threading.Event()
    original_emit = job.emit
    job.emit = lambda *args: (emit_called.set(), original_emit(*args))
    with job.running():
        assert emit_called.wait(120)

    send(order("2", "A", 2))
    TableJoinJob(deployment).catch_up()
    assert tiers(job) == [("1", "GOLD"), ("2", "GOLD")]


def test_finished_job_cannot_be_restarted(deployment, send):
    job = WindowJoinJob(deployment, WINDOW_LEFT)
    send(order("last", "A", 0))
    job.catch_up()
    job.finish()
    assert tiers(job) == [("last", "Unknown")]
    with pytest.raises(RuntimeError, match="has finished"):
        WindowJoinJob(deployment, WINDOW_LEFT).catch_up()


def test_job_fails_when_output_exists_without_checkpoint(deployment, send):
    send(order("1", "A", 0))
    TableJoinJob(deployment).catch_up()
    with pytest.raises(RuntimeError, match="no saved progress"):
        TableJoinJob(
            Deployment(deployment.topics, deployment.state / "elsewhere")
        ).catch_up()


def test_bootstrap_does_not_overwrite_log_updates_after_restart(
    spark, deployment, send
):
    roster_df = make_df(
        spark, [("A", "GOLD", at(99)), ("B", None, at(0))], SCHEMAS["customer_roster"]
    )
    for records in (
        [order("1", "A", 0), customer("A", "SILVER", -50)],
        [order("2", "A", 1), order("3", "B", 1)],
    ):
        send(*records)
        job = TableJoinJob(deployment)
        job.bootstrap(roster_df)
        job.catch_up()
    assert tiers(job) == [("1", "GOLD"), ("2", "SILVER"), ("3", "Unknown")]


def test_running_job_processes_new_records_and_stops_cleanly(deployment, send):
    job = TableJoinJob(Deployment(deployment.topics, deployment.state, trace=True))
    with job.running() as query:
        send(customer("A", "GOLD", 0), order("O1", "A", 2.5, amount=42.5))
        deadline = time.monotonic() + 120
        while job.output.read().isEmpty() and time.monotonic() < deadline:
            query.awaitTermination(1)
    assert query.exception() is None

    [(key, value)] = collect_rows(job.output.read().select("msg_key", "msg_value"))
    expected_fields = {
        "orderId": "O1",
        "customerId": "A",
        "customerTier": "GOLD",
        "productId": "P",
        "amount": 42.5,
    }
    assert (key, value) == ("O1", payload(expected_fields, 2.5))
    assert collect_rows(job.trace.read()) == [
        ("[consumer join][1704067202] customerId: A, orderId: O1, tier: GOLD",)
    ]
    assert f"{TABLE_LEFT.name}-topic" in deployment.topics.root.names()
    assert deployment.state.names() == [TABLE_LEFT.name]


def test_outer_join_trace_includes_match_type(deployment, send):
    job = WindowJoinJob(
        Deployment(deployment.topics, deployment.state, trace=True), WINDOW_OUTER
    )
    send(
        customer("A", "GOLD", 0),
        order("1", "A", 1),
        order("2", "B", 2),
        customer("C", "GOLD", 3),
    )
    job.catch_up()
    job.finish()
    messages = [
        "BOTH customerId: A",
        "ORDER_ONLY customerId: B",
        "CUSTOMER_ONLY customerId: C",
    ]
    assert_same_rows(
        job.trace.read(),
        [
            (f"[consumer join][170406720{n}] {msg}",)
            for n, msg in enumerate(messages, 1)
        ],
    )


def test_invalid_record_fails_strict_job_and_is_quarantined_on_lenient_rerun(
    spark, deployment, send
):
    send(order("1", "A", 0))
    truncated_record = (ORDERS_TOPIC, 4, 17, "key", '{"orderId"', at(0), at(0))
    deployment.topics.open(ORDERS_TOPIC).append(
        make_df(spark, [truncated_record], ENVELOPE_SCHEMA), "broken"
    )
    strict_job = TableJoinJob(
        Deployment(deployment.topics, deployment.state, strict=True)
    )
    with pytest.raises(
        StreamingQueryException, match="topic orders-topic, partition 4, offset 17"
    ):
        strict_job.catch_up()
    assert tiers(strict_job) == []

    lenient_job = TableJoinJob(deployment)
    lenient_job.catch_up()
    assert tiers(lenient_job) == [("1", "Unknown")]
    assert collect_rows(lenient_job.quarantine.read()) == [
        (*truncated_record, "bad_json")
    ]


@pytest.mark.parametrize(
    "release_when_idle, while_silent, outcome", [(True, ["1"], None), (False, [], 3)]
)
def test_idle_input_blocks_orders_unless_its_delayed_records_are_treated_as_late(
    scannable, send, release_when_idle, while_silent, outcome
):
    job = WatermarkJoinJob(scannable, release_when_idle=release_when_idle)
    send(customer("other", "GOLD", 0), order("1", "A", 5), order("2", "A", 100))
    job.catch_up()
    assert [
        key for (key,) in collect_rows(job.output.read().select("msg_key"))
    ] == while_silent

    send(customer("A", "GOLD", 6))
    job.catch_up()
    assert collect_rows(job.output.read().select("msg_key", "customer_offset")) == [
        ("1", outcome)
    ]
    assert collect_rows(job.late.read().select("log_offset")) == (
        [(3,)] if release_when_idle else []
    )

    job.finish()
    assert_same_rows(
        job.output.read().select("msg_key", "customer_offset"),
        [("1", outcome), ("2", None)],
    )


@pytest.mark.parametrize("busy_orders, busy_salts", [(200, 8), (1, 1)])
def test_only_hot_keys_are_salted_and_salting_survives_restart(
    spark, scannable, send, busy_orders, busy_salts
):
    retained_topic = scannable.topics.open("retained")
    historical_orders = [
        *(order(f"{n}", "busy", n) for n in range(busy_orders)),
        order("q", "quiet", 0),
    ]
    retained_topic.append(
        make_df(spark, envelopes(historical_orders), ENVELOPE_SCHEMA), "all"
    )
    job = WatermarkJoinJob(scannable, retained_orders=retained_topic.read())
    send(customer("busy", "GOLD", 1), customer("quiet", "SILVER", 1))
    job.catch_up()
    with configured(spark, job.settings()):
        state_df = (
            spark.read.format("statestore")
            .option("joinSide", "right")
            .load(job.progress.path)
        )
        replica_counts = dict(
            collect_rows(state_df.groupBy("value._right.customer_id").count())
        )
    assert replica_counts == {"busy": 2 * busy_salts, "quiet": 2}

    send(
        *(
            order(f"{customer_id}{n}", customer_id, 2)
            for customer_id in ("busy", "quiet")
            for n in range(20)
        )
    )
    WatermarkJoinJob(scannable).catch_up()
    counts_df = (
        WATERMARKED_LEFT_JOIN.decode(job.output.read())
        .groupBy("customer_id", "customer_tier")
        .count()
    )
    assert_same_rows(counts_df, [("busy", "GOLD", 20), ("quiet", "SILVER", 20)])


def test_watermarked_join_matches_batch_join_on_time_ordered_input(spark, rough_dir):
    logs = Dataset(spark, rough_dir).logs()
    replay = Replay(logs, clock="record_ts")
    job = WatermarkJoinJob(replay.deployment, salts=3)
    replay.run(job)

    records_df = logs.records()
    expected_df = window_join(
        *build_join_sides(records_df, "record_ts"), "customer_id", how="left"
    )
    assert_same_rows(
        job.output.read().select(*job.output.schema.names[3:7]),
        expected_df.select(*pair_position_columns()),
    )
    assert (
        job.quarantine.read().count() == logs.envelopes().count() - records_df.count()
    )


@pytest.mark.parametrize(
    "dataset, release_when_idle",
    [("sample_dir", True), ("sample_dir", False), ("rough_dir", True)],
)
def test_outage_replay_accounts_for_every_order(
    request, spark, dataset, release_when_idle
):
    data = Dataset(spark, request.getfixturevalue(dataset))
    outcomes = defaultdict(list)
    for row in stream_idle_input_release(
        spark, data.path, release_when_idle=release_when_idle
    ).collect():
        outcomes[row[:2]].append((row.outcome, row.batch_id))
    arrival_times = {
        row[:2]: row[2]
        for row in collect_rows(
            data.logs(ORDERS_TOPIC).records().select(*POSITION_COLUMNS, "arrival_ts")
        )
    }
    assert outcomes.keys() == arrival_times.keys()
    assert all(
        len(order_results) == 1
        or {outcome for outcome, _ in order_results} == {"matched"}
        for order_results in outcomes.values()
    )

    # The customer topic is idle from the second day to the fifth. Matches for later orders show that it has resumed.
    results = [
        (arrival_times[position], *result)
        for position, order_results in outcomes.items()
        for result in order_results
    ]
    recovery_batch_id = min(
        batch_id
        for arrival, outcome, batch_id in results
        if outcome == "matched" and arrival >= at(5 * DAY_S)
    )
    unmatched_batch_ids = [
        batch_id
        for arrival, outcome, batch_id in results
        if outcome == "unmatched" and arrival >= at(DAY_S)
    ]
    assert (min(unmatched_batch_ids) < recovery_batch_id) == release_when_idle


def test_replay_updates_monitor_total_after_each_delivery(spark):
    orders = [
        order("1", "A", 0, amount=2.0),
        order("2", "A", 1, amount=3.0, arrival=9 * DAY_S),
    ]
    replay = Replay(make_logs(spark, envelopes(orders)))
    monitor = RevenueJob(replay.deployment)
    replay.run(TableJoinJob(replay.deployment), monitor)
    assert [
        collect_rows(monitor.table.read(before_version).select("revenue"))
        for before_version in (1, 2)
    ] == [[(2.0,)], [(5.0,)]]


def test_streaming_window_join_matches_batch_result(spark, home):
    schema = "id int, key string, time timestamp"
    tables = [AppendTable(home / name, schema) for name in ("left", "right")]
    left_rows = [(n, "ab"[n % 2] if n % 9 else None, at(n * 7)) for n in range(30)]
    right_rows = [
        (n, "aabc"[n % 4] if n % 7 else None, at(n * 11 + 3)) for n in range(20)
    ]

    def outer_join(left_df, right_df):
        joined_df = window_join(
            Side(left_df, "left", "time"),
            Side(right_df, "right", "time"),
            "key",
            how="outer",
        )
        return joined_df.select(
            col("left.id").alias("left"), col("right.id").alias("right")
        )

    stream_df = outer_join(*(table.read_stream() for table in tables))
    writer = stream_df.writeStream.option(
        "checkpointLocation", (home / "progress").path
    ).trigger(availableNow=True)
    # A far-future sentinel row on both sides advances the watermark past all other records.
    sentinel_row = (-1, "end", at(1_000))
    for part, predicate in (
        ("early", lambda row: row[2] < at(100)),
        ("later", lambda row: row[2] >= at(100)),
    ):
        for table, rows in zip(tables, (left_rows, right_rows)):
            table.append(
                make_df(
                    spark, list(filter(predicate, [*rows, sentinel_row])), schema
                ).coalesce(1),
                part,
            )
        with configured(spark, {"spark.sql.shuffle.partitions": "2"}):
            query = writer.start((home / "out").path)
        query.awaitTermination()
    assert_same_rows(
        (home / "out").read(stream_df.schema),
        outer_join(*(table.read() for table in tables)),
    )
