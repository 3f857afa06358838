"""Mitigate data skew by splitting hot keys into slices of roughly equal size.

Fixed time buckets only distribute a hot key when its traffic is uniform; a burst still lands in one
task. Slice boundaries are instead sampled quantiles of the full sort order, so they adapt to the
data distribution. They are embedded in the plan as literals, which makes slice assignment
deterministic: a task retried after an executor loss assigns every row to the same slice.

Sampling only affects load balancing, never the results.
"""

import json
from collections import Counter
from collections.abc import Sequence
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    from_json,
    get,
    lit,
    min_by,
    pmod,
    when,
    xxhash64,
)

from timebraid.functions.clock import to_sortable_long
from timebraid.operators.sizing import estimate_size_bytes

# A slice id is a hash of the key whose low bits are replaced by the slice number. The number is 0
# for an unsplit key; for a hot key it is positive and increases with the sort order.
SLICE_COLUMN = "_slice"
_SLICE_NUMBER_MASK = (1 << 20) - 1
MAX_SLICES = 32_768

SAMPLE_EVERY_SETTING = "spark.timebraid.sampleEvery"
_DEFAULT_SAMPLE_EVERY = 512
_SAMPLES_PER_SLICE = 16
_SLICES_PER_PARTITION = 8
# At the default rate, inputs under a megabyte skip sampling: sorting them in one task is faster.
_UNSAMPLED_BYTES_PER_STEP = 2_048

ROWS_PER_TASK_SETTING = "spark.timebraid.rowsPerTask"
_DEFAULT_ROWS_PER_TASK = 500_000


class SlicedRows(NamedTuple):
    """A DataFrame with ``SLICE_COLUMN``, a predicate matching hot-key rows, and the highest slice number.

    ``tasks`` is the number of tasks to sort with, or None if the input is too small to need repartitioning.
    """

    rows: DataFrame
    is_hot: Column
    hot_slices: int
    tasks: int | None


class _Sample(NamedTuple):
    """Sorted sample points (key hash, then sort values) and the estimated input row count."""

    points: list[list[int]]
    population: int


def slice_hot_keys(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> SlicedRows:
    """Assign a slice id to every row. Without key columns, all rows are treated as one hot key.

    A key is hot when it has more than an eighth of an average shuffle partition's rows, and at
    least several thousand. ``order_by`` lists time or integer columns; rows that tie on all of
    them stay in the same slice.
    """
    if df.isStreaming:
        raise ValueError(
            "a stream cannot be put in order as a whole; apply the operator to each micro-batch"
        )
    hash_col = key_hash(keys)
    point_cols = [hash_col, *(to_sortable_long(df, name) for name in order_by)]
    sample = _sample_points(df, point_cols)
    boundaries = _compute_slice_boundaries(sample)
    num_tasks = _estimate_task_count(df.sparkSession, sample.population)
    if keys and not boundaries:
        return SlicedRows(
            df.withColumn(SLICE_COLUMN, hash_col), lit(False), 0, num_tasks
        )

    hot_hashes = sorted({boundary[0] for boundary in boundaries}) or [0]
    is_hot = hash_col.isin(hot_hashes)
    # A hash on its own sorts before all points of its key, so it is the lower bound of the key's first slice.
    lower_bounds = sorted(boundaries + [[hot_hash] for hot_hash in hot_hashes])
    numbered_df = _assign_slice_numbers(
        df, lower_bounds, when(is_hot, array(*point_cols))
    )
    return SlicedRows(
        numbered_df.withColumn(SLICE_COLUMN, hash_col + col(SLICE_COLUMN)),
        is_hot,
        len(lower_bounds),
        num_tasks,
    )


def estimate_slice_counts(
    df: DataFrame, hash_col: Column, order_by: Sequence[str]
) -> dict[int, int]:
    """Map each hot key hash to the estimated number of slices its rows need."""
    boundaries = _compute_slice_boundaries(
        _sample_points(
            df, [hash_col, *(to_sortable_long(df, name) for name in order_by)]
        )
    )
    return {
        hot_hash: count + 1
        for hot_hash, count in Counter(boundary[0] for boundary in boundaries).items()
    }


def find_hot_key_hashes(
    df: DataFrame, keys: Sequence[str], id_cols: Sequence[str]
) -> list[int]:
    """Return the ``key_hash`` of every hot key.

    Sampling depends only on ``id_cols``, so an expensive key is computed only for the sampled rows.
    """
    point_cols = [key_hash(keys), *(to_sortable_long(df, name) for name in id_cols)]
    return sorted(
        {
            boundary[0]
            for boundary in _compute_slice_boundaries(
                _sample_points(df, point_cols, drawn_from=1)
            )
        }
    )


def key_hash(keys: Sequence[Column | str]) -> Column:
    """Hash the key columns, clearing the low bits reserved for the slice number."""
    return slice_key_hash(xxhash64(*keys)) if keys else lit(0).cast("bigint")


def slice_key_hash(slice_id: Column) -> Column:
    """Extract the key hash, which all slices of a key share, from a slice id."""
    return slice_id.bitwiseAND(~_SLICE_NUMBER_MASK)


def slice_number(slice_id: Column) -> Column:
    """Extract the slice number, which orders the slices of a key, from a slice id."""
    return slice_id.bitwiseAND(_SLICE_NUMBER_MASK).cast("int")


def _sample_points(
    df: DataFrame, point_cols: list[Column], drawn_from: int = 0
) -> _Sample:
    """Collect a sorted uniform sample of at most ``_SAMPLES_PER_SLICE * MAX_SLICES`` points in one pass.

    Sampling uses a hash rather than a random number so that the filter is pushed down to the scans.
    Keeping the lowest hash in each of a fixed number of slots bounds the sample size without
    counting the rows first. The hash is computed over ``point_cols[drawn_from:]``.
    """
    conf = df.sparkSession.conf
    sample_every = int(conf.get(SAMPLE_EVERY_SETTING, str(_DEFAULT_SAMPLE_EVERY)))
    if estimate_size_bytes(df) < sample_every * _UNSAMPLED_BYTES_PER_STEP:
        return _Sample([], 0)
    num_partitions = _get_shuffle_partitions(df.sparkSession)
    num_slots = _SAMPLES_PER_SLICE * min(
        _SLICES_PER_PARTITION * num_partitions, MAX_SLICES
    )

    col_names = [f"_{index}" for index in range(len(point_cols))]
    sample_hash = xxhash64(*col_names[drawn_from:])
    sample_df = (
        df.select(*point_cols)
        .toDF(*col_names)
        .where(pmod(sample_hash, lit(sample_every)) == 0)
        .dropna()
        .groupBy(pmod(F.hash(*col_names), lit(num_slots)).alias("slot"))
        .agg(*(min_by(name, sample_hash) for name in col_names), F.count("*"))
    )
    sampled_rows = sample_df.drop("slot").collect()
    return _Sample(
        sorted(list(row[:-1]) for row in sampled_rows),
        sample_every * sum(row[-1] for row in sampled_rows),
    )


def _get_shuffle_partitions(spark: SparkSession) -> int:
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def _estimate_task_count(spark: SparkSession, row_count: int) -> int | None:
    """Estimate the number of sort tasks, or return None if Spark's own partitioning is sufficient.

    Spark sizes tasks by compressed bytes and never adds more, but sort memory scales with row count.
    """
    required_tasks = -(
        -row_count
        // int(spark.conf.get(ROWS_PER_TASK_SETTING, str(_DEFAULT_ROWS_PER_TASK)))
    )
    num_partitions = _get_shuffle_partitions(spark)
    return (
        max(required_tasks, num_partitions)
        if required_tasks > min(num_partitions, spark.sparkContext.defaultParallelism)
        else None
    )


def _compute_slice_boundaries(sample: _Sample) -> list[list[int]]:
    """Return the sample points that separate each key's slices. Only hot keys have boundaries."""
    return [
        boundary
        for _, points in groupby(sample.points, key=itemgetter(0))
        for boundary in list(points)[_SAMPLES_PER_SLICE::_SAMPLES_PER_SLICE]
    ]


def _assign_slice_numbers(
    df: DataFrame, lower_bounds: list[list[int]], point: Column
) -> DataFrame:
    """Set ``SLICE_COLUMN`` to the number of sorted ``lower_bounds`` <= ``point``, or 0 if ``point`` is null.

    The binary search is unrolled into projections because they support codegen, unlike a lambda.
    """
    bounds_array = from_json(lit(json.dumps(lower_bounds)), "array<array<bigint>>")
    count = col(SLICE_COLUMN)
    result_df = df.withColumns({"_point": point, SLICE_COLUMN: lit(0)})
    for bit in reversed(range(len(lower_bounds).bit_length())):
        candidate = count + (1 << bit)
        should_advance = get(bounds_array, candidate - 1) <= col("_point")
        result_df = result_df.withColumn(
            SLICE_COLUMN, when(should_advance, candidate).otherwise(count)
        )
    return result_df.drop("_point")
