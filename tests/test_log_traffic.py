"""Tests that payloads, which make up most of a log's size, stay out of shuffles and are stored compressed."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import expr, lit, timestamp_seconds

from tests.compare import assert_same_rows
from timebraid.model import ENVELOPE_SCHEMA
from timebraid.plans.publishing import Publisher
from timebraid.sources.tables import AppendTable
from timebraid.sources.topics import FolderTopics
from timebraid.streaming.backlog import Backlog


def count_shuffled_rows(spark, job_group: str) -> int:
    context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    context.listenerBus().waitUntilEmpty()
    stages = {
        stage
        for job in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job).stageIds
    }
    tracked_stages = filter(tracker.getStageInfo, stages)
    return sum(
        context.statusStore().lastStageAttempt(stage).shuffleWriteRecords()
        for stage in tracked_stages
    )


@pytest.mark.parametrize("copies", [1, 3])
def test_backlog_splits_into_exact_batches_with_limited_shuffle(spark, home, copies):
    # Synthetic log records.
    offset = expr(f"(id * 7 % 9000) div {copies}")
    records_df = spark.range(9_000, numPartitions=2).select(
        *(lit("text").alias(name) for name in ("topic", "msg_key", "msg_value")),
        *(
            timestamp_seconds(offset).alias(name)
            for name in ("record_ts", "arrival_ts")
        ),
        lit(0).cast("bigint").alias("log_partition"),
        offset.alias("log_offset"),
        lit(True).alias("is_order"),
    )
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", home.path)
    try:
        batches = Backlog(home, 4_000, "arrival_ts")._cut(records_df)
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert count_shuffled_rows(spark, home.path) < 9_000 / 2
    expected = [(i // copies, i // 4_000) for i in range(9_000)]
    assert_same_rows(
        batches.read(f"{ENVELOPE_SCHEMA}, step int").select("log_offset", "step"),
        expected,
    )


def test_messages_are_encoded_after_shuffle_and_zstd_compressed(
    spark, home, capsys, monkeypatch
):
    original_prepare, plans = AppendTable.prepare, []

    def capture_plan_and_prepare(table, df):
        if "msg_value" in df.columns:
            df.explain()
            plans.append(capsys.readouterr().out)
        return original_prepare(table, df)

    monkeypatch.setattr(AppendTable, "prepare", capture_plan_and_prepare)
    # Synthetic orders.
    outbox_df = spark.range(50).selectExpr(
        "id as order_seq",
        "'C' customer_id",
        "'P' product_id",
        "1d amount",
        "timestamp_seconds(id) created_ts",
    )
    assert (
        Publisher(FolderTopics(home / "topics"), home / "incomplete").orders(
            outbox_df, "all"
        )
        == 50
    )
    after_shuffle, before_shuffle = plans[0].split("Exchange", 1)
    assert "msg_value" in after_shuffle and "msg_value" not in before_shuffle
    footers = [
        pq.read_metadata(path) for path in Path(home.path, "topics").rglob("*.parquet")
    ]
    assert {
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_rows
    } == {"ZSTD"}
