"""Compute window join cardinalities for several configurations at once, without running the joins."""

from collections.abc import Sequence
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    inline,
    isnotnull,
    least,
    lit,
    struct,
    when,
)

from timebraid.functions.clock import to_micros
from timebraid.operators.side import Keys, Side, normalize_keys
from timebraid.operators.timeline import Timeline, count_of, max_of, min_of

_LEFT, _RIGHT, _EDGE = 0, 1, 2


class Trial(NamedTuple):
    """A window join configuration; ``among`` optionally names a boolean column that filters its inputs."""

    within: timedelta
    among: str | None = None


def match_counts(
    left: Side, right: Side, on: Keys, trials: Sequence[Trial]
) -> DataFrame:
    """Return one row of counts per trial, identified by its index in the ``trial`` column.

    ``pairs`` is the row count of the inner join. Each side's rows are counted as ``matched_*``,
    ``unmatched_*`` or ``excluded_*`` (filtered out), where ``*`` is ``left`` or ``right``.

    Each right row emits a marker at both bounds of its window. The pair count is the number of left
    rows before the end markers minus the number before the start markers; a row is matched if
    its nearest neighbour on the other side is within the window. The cost is independent of the
    number of pairs, and is lowest when the smaller input is on the right.
    """
    keys = normalize_keys(on)
    windows_us = sorted({to_micros(trial.within) for trial in trials})
    filter_columns = list(dict.fromkeys(trial.among for trial in trials))
    time_us = col("_at")
    role = col("_role")
    edge = col("_edge")

    right_points_df = _build_timeline_points(right, _RIGHT, keys, filter_columns)
    edge_offsets = lit(
        [offset for window_us in windows_us for offset in (-window_us - 1, window_us)]
    )
    markers_df = (
        right_points_df.where("_matchable")
        .withColumn("_edge", explode(edge_offsets))
        .withColumns({"_at": time_us + edge, "_role": lit(_EDGE)})
    )
    points_df = _build_timeline_points(left, _LEFT, keys, filter_columns).unionByName(
        right_points_df
    )
    points_df = points_df.unionByName(markers_df, allowMissingColumns=True)

    aggregates = {}
    for filter_index in range(len(filter_columns)):
        is_eligible = col("_matchable") & col(f"_among{filter_index}")
        aggregates[f"_lefts{filter_index}"] = count_of(is_eligible & (role == _LEFT))
        for side in (_LEFT, _RIGHT):
            side_time = when(is_eligible & (role == side), time_us)
            aggregates[f"_last{filter_index}_{side}"] = max_of(side_time)
            aggregates[f"_next{filter_index}_{side}"] = min_of(side_time).after()
    running_df = (
        Timeline.of(points_df, keys, ["_at", "_role", "_tie"])
        .with_running(**aggregates)
        .rows
    )

    # Pre-aggregate rows that have the same outcome in every trial to keep the per-row cost low.
    # Sum as decimal: the summed running counts overflow a bigint long before their difference does.
    partial_counts_df = running_df.groupBy(
        role,
        edge,
        *(f"_among{filter_index}" for filter_index in range(len(filter_columns))),
        *(
            _smallest_matching_window(windows_us, filter_index).alias(
                f"_reach{filter_index}"
            )
            for filter_index in range(len(filter_columns))
        ),
    ).agg(
        count("*").alias("_rows"),
        *(
            F.sum(
                when(role == _EDGE, col(f"_lefts{filter_index}").cast("decimal(20,0)"))
            ).alias(f"_lefts{filter_index}")
            for filter_index in range(len(filter_columns))
        ),
    )
    trial_counts = [
        struct(
            lit(index).alias("trial"),
            *_counts(to_micros(within), filter_columns.index(among)),
        )
        for index, (within, among) in enumerate(trials)
    ]
    return partial_counts_df.agg(array(*trial_counts).alias("trials")).select(
        inline("trials")
    )


def _build_timeline_points(
    side: Side, role: int, keys: list[str], filter_columns: list[str | None]
) -> DataFrame:
    is_matchable = isnotnull(side.time)
    for key in keys:
        is_matchable &= isnotnull(key)
    return side.rows.select(
        *keys,
        coalesce(side.time_us, lit(0)).alias("_at"),
        lit(role).alias("_role"),
        F.hash(side.time, *side.sequence).alias("_tie"),
        is_matchable.alias("_matchable"),
        *(
            (col(name) if name else lit(True)).alias(f"_among{filter_index}")
            for filter_index, name in enumerate(filter_columns)
        ),
    )


def _smallest_matching_window(windows_us: list[int], filter_index: int) -> Column:
    """Return the smallest window in which a row has a match, or null if there is none."""

    def distance_to(side: int) -> Column:
        return least(
            col("_at") - col(f"_last{filter_index}_{side}"),
            col(f"_next{filter_index}_{side}") - col("_at"),
        )

    role = when(col("_matchable"), col("_role"))
    distance = when(role == _LEFT, distance_to(_RIGHT)).when(
        role == _RIGHT, distance_to(_LEFT)
    )
    return coalesce(
        *(when(distance <= window_us, window_us) for window_us in windows_us)
    )


def _counts(window_us: int, filter_index: int) -> list[Column]:
    def sum_if(column: str, condition: Column) -> Column:
        return coalesce(F.sum(when(condition, col(column))), lit(0))

    edge = col("_edge")
    is_included = col(f"_among{filter_index}")
    left_count_column = f"_lefts{filter_index}"
    is_matched = coalesce(col(f"_reach{filter_index}") <= window_us, lit(False))
    pair_count = sum_if(left_count_column, is_included & (edge == window_us)) - sum_if(
        left_count_column, is_included & (edge == -window_us - 1)
    )
    outcomes = {
        "matched": is_included & is_matched,
        "unmatched": is_included & ~is_matched,
        "excluded": ~is_included,
    }
    return [
        pair_count.cast("bigint").alias("pairs"),
        *(
            sum_if("_rows", (col("_role") == role) & condition).alias(
                f"{outcome}_{side}"
            )
            for side, role in (("left", _LEFT), ("right", _RIGHT))
            for outcome, condition in outcomes.items()
        ),
    ]
