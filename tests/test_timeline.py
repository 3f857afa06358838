"""Running aggregates over keys partitioned into slices."""

import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from tests.builders import make_df
from tests.compare import assert_same_rows
from timebraid import Timeline, closest, count_of, max_of, min_of, sum_of


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Return (key, time, id, value) rows. Values are sparse so that some slices contain only nulls."""
    rng = random.Random(5)
    return [
        (
            rng.choice(["hot", "hot", None, f"k{rng.randrange(40)}"]),
            rng.randrange(-3, 4),
            row_id,
            value,
        )
        for row_id in range(900)
        for value in [rng.randrange(-50, 50) if rng.random() < 0.08 else None]
    ]


@pytest.mark.parametrize("keys", [["key"], []])
def test_running_aggregates_match_row_by_row_scan(spark, rows, keys):
    df = make_df(spark, rows, "key string, time int, id bigint, value bigint")
    aggregates = {"sum": sum_of, "min": min_of, "max": max_of, "closest": closest}
    timeline = Timeline.of(df, keys, ["time", "id"]).with_running(
        **{f"{name}_so_far": agg_fn("value") for name, agg_fn in aggregates.items()},
        **{
            f"{name}_before": agg_fn("value").before()
            for name, agg_fn in aggregates.items()
        },
        **{
            f"{name}_after": agg_fn("value").after()
            for name, agg_fn in aggregates.items()
        },
    )
    assert timeline.rows_with_slice("slice").select("slice").distinct().count() > 10

    def aggregate_frame(frame_rows):
        values = [value for *_, value in frame_rows if value is not None]
        return (
            (sum(values), min(values), max(values), values[-1])
            if values
            else (None,) * 4
        )

    def get_group_key(row):
        return repr(row[: len(keys)])

    expected = []
    for _, group in groupby(
        sorted(rows, key=lambda row: (get_group_key(row), row[1], row[2])),
        get_group_key,
    ):
        ordered = list(group)
        expected += [
            (
                *row,
                *aggregate_frame(ordered[: n + 1]),
                *aggregate_frame(ordered[:n]),
                *aggregate_frame(ordered[:n:-1]),
            )
            for n, row in enumerate(ordered)
        ]
    assert_same_rows(timeline.rows, expected)


def test_running_aggregates_can_be_chained_across_filter(spark):
    df = spark.range(600).withColumn("key", lit("hot"))
    timeline = (
        Timeline.of(df, ["key"], ["id"])
        .with_running(number=count_of())
        .where(col("number") % 100 == 0)
        .with_running(kept=count_of(), following=closest("id").after())
    )
    expected = [(n * 100 - 1, n, n * 100 + 99 if n < 6 else None) for n in range(1, 7)]
    assert_same_rows(timeline.rows.select("id", "kept", "following"), expected)


def test_skewed_key_with_identical_timestamps_is_split_into_small_slices(spark):
    is_burst = col("id") % 3 == 0
    df = spark.range(90_000).select(
        "id",
        when(is_burst, -1).otherwise(col("id") % 5_000).alias("key"),
        (~is_burst).cast("int").alias("time"),
    )
    sliced_df = Timeline.of(df, ["key"], ["time", "id"]).rows_with_slice("slice")
    max_slice_rows = (
        sliced_df.groupBy("key", "slice").count().agg(F.max("count")).first()[0]
    )
    assert max_slice_rows < 90_000 / 25


def test_rejects_string_ordering_column(spark):
    with pytest.raises(TypeError, match="must be a time or an integer"):
        Timeline.of(make_df(spark, [("a",)], "name string"), [], ["name"])
