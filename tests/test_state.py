"""Keyed state and size-limited steps: micro-batch cost and storage footprint."""

from collections import Counter
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, isnull, lit

from tests.builders import RecordProducer, at, customer, make_df, order
from tests.compare import assert_same_rows, collect_rows, run_sql
from timebraid.definitions import load_sql_definition
from timebraid.joins import WINDOW_LEFT
from timebraid.model import (
    ARRIVAL_ORDER,
    ENVELOPE_SCHEMA,
    ORDERS_TOPIC,
    POSITION_COLUMNS,
)
from timebraid.session import run_concurrently
from timebraid.sources.dataset import Dataset
from timebraid.sources.topics import FolderTopics
from timebraid.streaming.bursts import BurstsJob
from timebraid.streaming.job import Deployment
from timebraid.streaming.table_joins import (
    TableJoinJob,
    publish_and_enrich,
    stream_backlog_catchup,
)
from timebraid.streaming.tiers import CurrentTiersJob
from timebraid.streaming.versioned_join import VersionedJoinJob
from timebraid.streaming.window_joins import WindowJoinJob


def test_rows_per_micro_batch_are_independent_of_table_size(spark, home):
    def collect_batch_metrics(num_customers: int) -> list[tuple[int, int]]:
        run_dir = home / str(num_customers)
        deployment = Deployment(
            FolderTopics(run_dir / "topics"),
            run_dir / "state",
            state_partitions=2,
            step_records=3,
        )
        job = TableJoinJob(deployment)
        roster_df = spark.range(num_customers).select(
            col("id").cast("string").alias("customer_id")
        )
        job.bootstrap(
            roster_df.withColumns({"tier": lit("OLD"), "updated_ts": lit(at(0))})
        )
        steps = [
            (
                order("a", f"{n}", n),
                order("b", f"{n + 50}", n),
                customer(f"{n + 1}", "NEW", n),
            )
            for n in range(21)
        ]
        RecordProducer(deployment)(*(record for step in steps for record in step))
        with job.state_open():
            job.catch_up()
            batches = [
                batch
                for batch in job.state.query.recentProgress
                if batch.numInputRows and batch.batchId > 0
            ]
        assert Counter(collect_rows(job.results().select("customer_tier"))) == {
            ("OLD",): 22,
            ("NEW",): 20,
        }
        return [
            (batch.numInputRows, batch.stateOperators[0].numRowsUpdated)
            for batch in batches
        ]

    small_metrics, large_metrics = run_concurrently(
        spark, lambda: collect_batch_metrics(200), lambda: collect_batch_metrics(20_000)
    )
    # Each batch has two order lookups and one state update, which shares its key with the first order.
    assert small_metrics == large_metrics == [(3, 2)] * 20


def test_repeated_restarts_leave_no_parquet_files_in_state_folder(
    spark, deployment, send
):
    for n in range(10):
        send(order(f"{n}", "A", n), customer("A", f"after {n}", n))
        join_job, bursts_job, tiers_job = jobs = [
            job_cls(deployment)
            for job_cls in (TableJoinJob, BurstsJob, CurrentTiersJob)
        ]
        run_concurrently(spark, *(job.catch_up for job in jobs))
    expected = [(f"{n}", f"after {n - 1}" if n else "Unknown") for n in range(10)]
    assert_same_rows(join_job.results().select("order_id", "customer_tier"), expected)
    assert collect_rows(bursts_job.table.read().select("orders")) == [(6,)]
    assert collect_rows(tiers_job.table.read().select("tier", "versions")) == [
        ("after 9", 10)
    ]
    assert [
        file for job in jobs for file in Path(job.state.folder.path).rglob("*.parquet")
    ] == []


def test_window_is_emitted_once_on_close(scannable, send):
    job, snapshots = BurstsJob(scannable), []
    for orders in ([("A", 0), ("B", 0)], [("A", 5)], [("A", 6)]):
        send(*(order("1", customer_id, time) for customer_id, time in orders))
        job.catch_up()
        snapshots.append(collect_rows(job.table.read().select("customer_id", "orders")))
    assert snapshots == [[], [], [("A", 2)]]
    job.finish()
    assert_same_rows(
        job.table.read().select("customer_id", "orders"), [("A", 2), ("A", 1), ("B", 1)]
    )


def test_tier_history_is_read_only_when_order_predates_recent_versions(
    deployment, send
):
    job = VersionedJoinJob(deployment, recent_versions=2)
    read_calls = []
    original_read = job.history.read
    job.history.read = lambda: read_calls.append(1) or original_read()
    with job.state_open():
        send(
            *(customer("A", f"T{time}", time) for time in (0, 10, 20)),
            order("recent", "A", 10, arrival=100),
        )
        job.catch_up()
        send(order("old", "A", 9, arrival=200))
        job.catch_up()
        assert not read_calls
        job.finish()
    assert read_calls
    assert_same_rows(
        job.results().select("order_id", "customer_tier"),
        [("recent", "T10"), ("old", "T0")],
    )


def test_micro_batch_without_valid_records_preserves_state(spark, scannable, send):
    jobs = [
        TableJoinJob(scannable),
        WindowJoinJob(scannable, WINDOW_LEFT),
        VersionedJoinJob(scannable),
    ]
    null_payload_df = make_df(
        spark, [(ORDERS_TOPIC, 9, 0, None, None, at(0), at(0))], ENVELOPE_SCHEMA
    )
    deliveries = (
        lambda: send(customer("A", "GOLD", 0)),
        lambda: scannable.topics.open(ORDERS_TOPIC).append(null_payload_df, "invalid"),
        lambda: send(order("1", "A", 1)),
    )
    for deliver in deliveries:
        deliver()
        run_concurrently(spark, *(job.catch_up for job in jobs))
    for job in jobs:
        job.finish()
        assert collect_rows(job.results().select("order_id", "customer_tier")) == [
            ("1", "GOLD")
        ]


def test_running_job_continues_in_steps_after_draining_backlog(deployment, send):
    job = TableJoinJob(replace(deployment, step_records=1))
    send(customer("A", "GOLD", 0), order("1", "A", 1))
    with job.running() as query:
        query.processAllAvailable()
        send(order("2", "A", 2))
        query.processAllAvailable()
    result_df = job.results("batch_id").select("order_id", "customer_tier", "batch_id")
    assert_same_rows(result_df, [("1", "GOLD", 1), ("2", "GOLD", 2)])
    assert list(Path(job.home.path).rglob("*.parquet")) == []


def test_steps_consume_both_logs_in_arrival_order_up_to_record_limit(spark, rough_dir):
    logs = Dataset(spark, rough_dir).logs()
    records = sorted(
        collect_rows(
            logs.decoded().select(*ARRIVAL_ORDER, col("is_order") & isnull("reason"))
        )
    )
    records_per_step = -(-len(records) // 5)
    expected_steps = [
        (*row[2:4], index // records_per_step + 1)
        for index, row in enumerate(records)
        if row[-1]
    ]
    result_df = stream_backlog_catchup(spark, rough_dir)
    assert_same_rows(result_df.select(*POSITION_COLUMNS, "step_no"), expected_steps)
    columns = ["order_id", "customer_id", "customer_tier"]
    expected = run_sql(load_sql_definition("stream_table_join_left"), rough_dir)
    assert_same_rows(result_df.select(*columns), expected.select(columns))


def test_backlog_resumes_from_failed_step(deployment, send):
    send(
        customer("A", "GOLD", 0, arrival=0),
        *(order(f"{n}", "A", 0, arrival=0) for n in range(5)),
    )
    stepped_deployment = replace(deployment, step_records=2)
    handled_batch_ids = []

    class FailOnceJob(TableJoinJob):
        def handle(self, batch_df, batch_id):
            super().handle(batch_df, batch_id)
            handled_batch_ids.append(batch_id)
            if handled_batch_ids == [0, 1]:
                raise OSError("crashed")

    with pytest.raises(StreamingQueryException, match="crashed"):
        FailOnceJob(stepped_deployment).catch_up()
    FailOnceJob(stepped_deployment).catch_up()
    assert handled_batch_ids == [0, 1, 1, 2]
    result_df = (
        TableJoinJob(stepped_deployment)
        .results("batch_id")
        .select("order_id", "customer_tier", "batch_id")
    )
    assert_same_rows(result_df, [(f"{n}", "GOLD", (n + 1) // 2) for n in range(5)])
    with pytest.raises(RuntimeError, match="take steps"):
        TableJoinJob(deployment).catch_up()


@pytest.mark.parametrize("steps", [1, 7])
def test_end_to_end_enrichment_is_independent_of_step_count(spark, rough_dir, steps):
    expected = run_sql(load_sql_definition("publish_and_enrich"), rough_dir)
    assert_same_rows(publish_and_enrich(spark, rough_dir, steps), expected)
