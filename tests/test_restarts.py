"""Recovery of all streaming jobs on a shared input split mid-burst, with a restart at each split and one crash."""

from collections import Counter
from datetime import timedelta
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import isnotnull

from tests.builders import DAY_S, at
from tests.compare import assert_same_rows, collect_rows, run_sql
from timebraid import anchored_windows
from timebraid.definitions import load_sql_definition
from timebraid.joins import WINDOW_INNER, WINDOW_LEFT, WINDOW_OUTER
from timebraid.model import ORDERS_TOPIC, POSITION_COLUMNS
from timebraid.session import run_concurrently
from timebraid.sources.dataset import Dataset
from timebraid.sources.topics import FolderTopics
from timebraid.streaming.bursts import BurstsJob
from timebraid.streaming.copies import CleanOrdersJob, MirrorJob
from timebraid.streaming.job import Deployment, StreamingJob
from timebraid.streaming.monitors import MatchRateJob, RevenueJob
from timebraid.streaming.replay import Replay
from timebraid.streaming.table_joins import TableJoinJob
from timebraid.streaming.tiers import CurrentTiersJob, TierChangesJob
from timebraid.streaming.versioned_join import VersionedJoinJob
from timebraid.streaming.window_joins import WindowJoinJob

SECOND = timedelta(seconds=1)


def crash_before_commit(job: StreamingJob) -> None:
    """Run a micro-batch that completes its writes but fails before Spark commits it."""
    original_handle = job.handle

    def handle_then_fail(batch_df, batch_id):
        original_handle(batch_df, batch_id)
        raise OSError("crashed")

    job.handle = handle_then_fail
    with pytest.raises(StreamingQueryException, match="crashed"):
        job.catch_up()


@pytest.fixture(scope="module")
def jobs(spark, rough_dir) -> dict[str, StreamingJob]:
    split_times = [at(DAY_S + 3), at(3 * DAY_S - 12), at(3 * DAY_S), at(3 * DAY_S + 25)]
    replay = Replay(Dataset(spark, rough_dir).logs(), cuts=split_times)
    deployment = replay.deployment
    mirror_deployment = Deployment(
        FolderTopics(deployment.state / "copies"), deployment.state
    )
    job_factories = {
        "inner": lambda: WindowJoinJob(deployment, WINDOW_INNER),
        "outer": lambda: WindowJoinJob(deployment, WINDOW_OUTER),
        "grace": lambda: WindowJoinJob(deployment, WINDOW_LEFT, grace=5 * SECOND),
        "table": lambda: TableJoinJob(deployment),
        "versioned": lambda: VersionedJoinJob(deployment, recent_versions=3),
        "current": lambda: CurrentTiersJob(deployment),
        "changes": lambda: TierChangesJob(deployment),
        "clean": lambda: CleanOrdersJob(deployment),
        "bursts": lambda: BurstsJob(deployment, size=3 * SECOND, grace=12 * SECOND),
        "mirror": lambda: MirrorJob(
            mirror_deployment,
            ORDERS_TOPIC,
            deployment.topics.open(ORDERS_TOPIC).read_stream(),
        ),
    }
    monitor_factories = {
        "revenue": lambda: RevenueJob(deployment),
        "match rate": lambda: MatchRateJob(deployment),
    }

    def run_job(factory, crash: bool) -> None:
        if crash:
            crash_before_commit(factory())
        factory().catch_up()

    for delivery_number in replay.deliver():
        run_concurrently(
            spark,
            *(
                partial(run_job, factory, delivery_number == 2)
                for factory in job_factories.values()
            )
        )
        run_concurrently(
            spark,
            *(
                partial(run_job, factory, delivery_number == 2)
                for factory in monitor_factories.values()
            )
        )
    jobs = {name: factory() for name, factory in job_factories.items()}
    for _ in range(2):
        run_concurrently(spark, *(job.finish for job in jobs.values()))
    run_job(monitor_factories["match rate"], crash=False)
    return jobs | {name: factory() for name, factory in monitor_factories.items()}


@pytest.fixture
def defined(rough_dir):
    return lambda job_name: run_sql(load_sql_definition(job_name), rough_dir)


def test_window_joins(jobs, defined):
    assert_same_rows(
        jobs["inner"].results("msg_key"), defined("stream_window_join_inner")
    )
    assert_same_rows(
        jobs["outer"].results("msg_key"), defined("stream_window_join_outer")
    )


def test_late_records(jobs, defined):
    columns = [*POSITION_COLUMNS, "customer_id", "record_ts"]
    assert_same_rows(
        jobs["inner"].late.read().select(*columns),
        defined("late_records").select(columns),
    )


def test_window_join_with_grace_period(jobs, defined):
    expected = defined("window_join_with_grace").select(range(4))
    assert_same_rows(
        jobs["grace"].output.read().select(*expected.column_names).dropna(), expected
    )


def test_table_join_and_revenue_by_tier(jobs, defined):
    assert_same_rows(
        jobs["table"].results("msg_key"), defined("stream_table_join_left")
    )
    assert_same_rows(jobs["revenue"].table.read(), defined("stream_revenue_by_tier"))


def test_match_rate(jobs):
    results = collect_rows(
        jobs["outer"]
        .output.read()
        .select("record_ts", "order_offset", "customer_offset")
    )
    match_types = {
        (False, False): "BOTH",
        (False, True): "ORDER_ONLY",
        (True, False): "CUSTOMER_ONLY",
    }
    hourly_counts = Counter(
        (
            record_ts.replace(minute=0, second=0, microsecond=0),
            match_types[order_offset is None, customer_offset is None],
        )
        for record_ts, order_offset, customer_offset in results
    )
    assert_same_rows(
        jobs["match rate"].table.read(),
        [(*key, count) for key, count in hourly_counts.items()],
    )


def test_versioned_join(jobs, defined):
    columns = (
        "order_partition",
        "order_offset",
        "order_id",
        "customer_tier",
        "tier_record_ts",
    )
    actual_df = (
        jobs["versioned"].results(*columns[:2], "tier_record_ts").select(*columns)
    )
    assert_same_rows(actual_df, defined("stream_table_join_versioned"))


def test_current_tiers_and_tier_changes(jobs, defined):
    assert_same_rows(jobs["current"].table.read(), defined("stream_latest_by_key"))
    assert_same_rows(jobs["changes"].results(), defined("stream_tier_changes"))


def test_order_deduplication(jobs, defined):
    expected = defined("stream_drop_resent_orders").select(list(POSITION_COLUMNS))
    assert_same_rows(jobs["clean"].output.read().select(*POSITION_COLUMNS), expected)


def test_bursts_with_multiple_open_windows(spark, rough_dir, jobs):
    orders_df = Dataset(spark, rough_dir).logs(ORDERS_TOPIC).records("amount")
    windowed_df = anchored_windows(
        orders_df,
        "customer_id",
        "record_ts",
        ["arrival_ts", *POSITION_COLUMNS],
        3 * SECOND,
        12 * SECOND,
    )
    by_window = windowed_df.where(isnotnull("anchor_ts")).groupBy(
        "customer_id", "anchor_ts"
    )
    assert_same_rows(
        jobs["bursts"].table.read(),
        by_window.agg(F.count("*"), F.max("record_ts"), F.sum("amount")),
    )


def test_mirror(spark, rough_dir, jobs):
    assert_same_rows(
        jobs["mirror"].output.read(), Dataset(spark, rough_dir).table("order_log")
    )


def test_quarantined_records(jobs, defined):
    combined_df = (
        jobs["current"].quarantine.read().union(jobs["clean"].quarantine.read())
    )
    for rejects_df in (jobs["outer"].quarantine.read(), combined_df):
        assert_same_rows(
            rejects_df.drop("record_ts", "arrival_ts"), defined("decode_rejects")
        )
