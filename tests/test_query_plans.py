"""Tests for the physical plan properties that determine whether the jobs scale."""

import re
from collections import Counter

import pytest
from pyspark.sql.functions import col, spark_partition_id, timestamp_seconds, when

from tests.compare import assert_same_rows, collect_rows, run_sql
from timebraid import Side, Timeline, count_of, window_join
from timebraid.catalog import discover_reports
from timebraid.definitions import load_sql_definition
from timebraid.model import ORDERS_TOPIC
from timebraid.operators.decoding import valid
from timebraid.operators.sizing import broadcast_if_small
from timebraid.operators.window_join import _SaltConfig
from timebraid.session import configured
from timebraid.sources.dataset import Dataset


@pytest.fixture
def plan_of(spark, capsys):
    """Return a function that captures a DataFrame's physical plan with automatic broadcast joins disabled."""

    def explain(df) -> str:
        capsys.readouterr()
        with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
            df.explain()
        return capsys.readouterr().out

    return explain


@pytest.fixture
def job_plan(spark, sample_dir, plan_of):
    return lambda job: plan_of(discover_reports()[job](spark, sample_dir))


@pytest.mark.parametrize(
    "job",
    [
        "table_join_left",
        "window_join_nearest",
        "window_size_sweep",
        "spend_around_tier_change",
        "stream_time",
    ],
)
def test_lookups_partition_by_slice_without_joins_or_broadcasts(job_plan, job):
    plan = job_plan(job)
    assert not re.search("Join|CartesianProduct|Broadcast", plan)
    assert "hashpartitioning(_slice" in plan
    assert "Python" not in plan


def test_global_running_total_avoids_single_partition(job_plan):
    assert "SinglePartition" not in job_plan("join_buffer_peaks")


def test_window_joins_are_equi_joins_on_a_time_bucket(job_plan):
    joins = re.findall(
        r"(\w+Join|CartesianProduct) (.*)", job_plan("window_join_outer")
    )
    assert [(strategy, "_other_bucket" in details) for strategy, details in joins] == [
        ("SortMergeJoin", True)
    ] * 2


@pytest.mark.parametrize("burst_on", ["left", "right"])
def test_skewed_time_bucket_is_split_across_tasks(spark, burst_on):
    is_burst = col("id") % 3 == 0
    skewed_df = spark.range(60_000).select(
        "id", when(is_burst, 0).otherwise(col("id") % 1_000).alias("key")
    )
    small_df = spark.range(1_000).withColumn("key", col("id").cast("int"))
    left, right = (
        Side(
            (skewed_df if name == burst_on else small_df).withColumn(
                "time", timestamp_seconds("key")
            ),
            name,
            "time",
            ["id"],
        )
        for name in ("left", "right")
    )
    unoptimized_conf = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with configured(spark, unoptimized_conf):
        joined_df = window_join(left, right, "key", how="left")
        partition_sizes = Counter(collect_rows(joined_df.select(spark_partition_id())))
    assert partition_sizes.total() == 60_000
    assert max(partition_sizes.values()) < 60_000 / 10


@pytest.mark.parametrize("size", [20_000, 80_000])
def test_sort_partition_size_stays_bounded_as_input_grows(spark, size):
    df = spark.range(size).select("id", (col("id") % 4_000).alias("key"))
    with configured(spark, {"spark.timebraid.rowsPerTask": "1000"}):
        numbered_df = (
            Timeline.of(df, ["key"], ["id"]).with_running(number=count_of()).rows
        )
        actual = collect_rows(numbered_df.select(spark_partition_id(), "id", "number"))
    assert sorted(row[1:] for row in actual) == [
        (i, i // 4_000 + 1) for i in range(size)
    ]
    assert max(Counter(row[0] for row in actual).values()) < 2_000


def test_match_counts_are_unaffected_by_rows_per_task_limit(spark, rough_dir, plan_of):
    with configured(spark, {"spark.timebraid.rowsPerTask": "100"}):
        counts_df = discover_reports()["window_size_vs_grace"](spark, rough_dir)
    assert (
        max(
            map(
                int,
                re.findall(
                    r"hashpartitioning\(_slice[^)]*, (\d+)\)", plan_of(counts_df)
                ),
            )
        )
        > 8
    )
    assert_same_rows(
        counts_df, run_sql(load_sql_definition("window_size_vs_grace"), rough_dir)
    )


def test_large_burst_does_not_inflate_salt_factor_of_small_burst(spark):
    salt_factors_df = spark.range(3).select(
        _SaltConfig(bursts={0: 100, 1: 2}).ways_in(col("id"))
    )
    assert collect_rows(salt_factors_df) == [(128,), (2,), (1,)]


def test_scan_uses_column_pruning_and_predicate_pushdown(job_plan):
    plan = job_plan("table_join_with_expiry")
    assert "product_id" not in plan and "amount" not in plan
    assert "PushedFilters: [IsNotNull(tier)" in plan


def test_payload_is_matched_and_parsed_once_despite_filters(spark, sample_dir, plan_of):
    valid_df = valid(Dataset(spark, sample_dir).logs(ORDERS_TOPIC).decoded())
    plan = plan_of(valid_df.where("amount > 100 and log_partition = 3"))
    assert (plan.count("parseJson"), plan.count("RLIKE(msg_value")) == (1, 1)
    assert "EqualTo(log_partition,3)" in plan


def test_broadcast_if_small_broadcasts_only_within_limit(spark, plan_of):
    for limit, strategy in ((10_000, "BroadcastHashJoin"), (10, "SortMergeJoin")):
        assert strategy in plan_of(
            spark.range(9).join(broadcast_if_small(spark.range(100), limit), "id")
        )
