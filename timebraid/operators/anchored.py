"""Fixed-size windows anchored at the event that opens them.

Neither tumbling nor session windows express this: each window's start depends on where the previous
one ended. This chain is sequential, so it is scanned in Python, with hot keys split into slices.
Each slice first computes a transition from every possible entry point to the resulting window end.
These transitions form a much shorter chain, which is solved to find each slice's actual entry point.
"""

from collections.abc import Iterator, Sequence
from datetime import timedelta

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    greatest,
    lit,
    row_number,
    timestamp_add,
    when,
    xxhash64,
)

from timebraid.functions.clock import to_micros, to_sortable_long
from timebraid.model import NO_GRACE
from timebraid.operators.lookup import look_up
from timebraid.operators.side import Keys, Side, normalize_keys
from timebraid.operators.timeline import Timeline, max_of
from timebraid.sources.scratch import stage

# Number of adjacent slices merged at each recursion level.
FAN_IN = 64


def anchored_windows(
    rows: DataFrame,
    on: Keys,
    time: str,
    arrival: Sequence[str],
    size: timedelta,
    grace: timedelta = NO_GRACE,
) -> DataFrame:
    """Assign rows to windows in arrival order, adding ``status`` and ``anchor_ts`` (the window start).

    A key's first row, and any row past the end of its latest window, has status ``opened`` and starts
    a window from its time to ``size`` later, inclusive. Any other row within a window is ``joined``,
    unless the key's stream time is more than ``grace`` past that window's end. The rest are ``dropped``
    with a null anchor: windows are never opened retroactively, or for a null key or time.
    """
    keys = normalize_keys(on)
    size_us = to_micros(size)
    event_time = col("_time_us")
    stream_time = col("_seen_us")
    timeline = Timeline.of(
        rows.withColumn("_time_us", to_sortable_long(rows, time)), keys, arrival
    )
    stream_time_df = stage(
        timeline.with_running(_seen_us=max_of(event_time).before()).rows_with_slice(
            "_block"
        )
    )
    events = Side(stream_time_df, "event", time, arrival)

    # Only a row that advances stream time can open a window.
    advances_time = stream_time.isNull() | (event_time > stream_time)
    candidates_df = (
        events.matchable(keys)
        .where(advances_time)
        .select(*keys, "_block", event_time, (event_time + size_us).alias("_until_us"))
    )
    anchors_df = stage(
        _find_anchors(candidates_df, keys, size_us, timeline.hot_slices).select(
            *keys, event_time
        )
    )

    lookup_df = look_up(
        events,
        Side(anchors_df, "anchor", "_time_us"),
        keys,
        _anchor_us=max_of(event_time),
    )
    anchor = col("_anchor_us")
    is_accepted = (event_time <= anchor + size_us) & (
        greatest(event_time, stream_time) <= anchor + size_us + to_micros(grace)
    )
    status = (
        when(advances_time & (event_time == anchor), "opened")
        .when(is_accepted, "joined")
        .otherwise("dropped")
    )
    anchor_ts = timestamp_add("MICROSECOND", anchor - event_time, col(time))
    return lookup_df.select(
        *rows.columns,
        status.alias("status"),
        when(is_accepted, anchor_ts).alias("anchor_ts"),
    )


def _find_anchors(
    candidates_df: DataFrame, keys: list[str], size_us: int, last_block: int
) -> DataFrame:
    """Return each key's anchors: its first candidate, then the first past each anchor's ``_until_us``.

    A key is either entirely in block 0, or split into time-ordered blocks from 1 to ``last_block``.
    """
    if last_block == 0:
        return _scan_block_anchors(candidates_df, keys)

    block = col("_block")
    transitions_df = _compute_block_transitions(
        candidates_df.where(block > 0), keys, size_us
    )
    last_parent_block = 0 if last_block <= FAN_IN else -(-last_block // FAN_IN)
    parent_block = ceil(block / FAN_IN).cast("int") if last_parent_block else lit(0)
    parent_df = transitions_df.withColumns({"_block": parent_block, "_entered": block})

    # The broadcast is small: the chain enters a block at most once, so there is at most one entry per slice.
    # Barring collisions, hot keys don't share blocks, so a hash can replace the key and an entry is three numbers.
    key_hash = xxhash64(*keys, lit("entry"))
    entries_df = _find_anchors(parent_df, keys, size_us, last_parent_block).select(
        key_hash.alias("_entry_key"),
        col("_entered").alias("_entry_block"),
        col("_time_us").alias("_entry_us"),
    )
    join_condition = [block == col("_entry_block"), key_hash == col("_entry_key")]
    remaining_df = candidates_df.join(
        broadcast(entries_df), join_condition, "left"
    ).where((block == 0) | (col("_time_us") >= col("_entry_us")))
    return _scan_block_anchors(remaining_df.select(*candidates_df.columns), keys)


def _scan_block_anchors(candidates_df: DataFrame, keys: list[str]) -> DataFrame:
    """Scan each block for anchors, starting from its first candidate, one Arrow batch at a time."""

    def select_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        window_end_us = 0
        for batch in batches:
            anchor_indices = []
            columns = (
                batch[name].to_numpy().tolist()
                for name in ("_rank", "_time_us", "_until_us")
            )
            for index, (rank, time_us, until_us) in enumerate(zip(*columns)):
                if rank == 1 or time_us > window_end_us:
                    window_end_us = until_us
                    anchor_indices.append(index)
            yield batch.take(pa.array(anchor_indices, pa.int64()))

    block_window = Window.partitionBy(*keys, "_block").orderBy("_time_us")
    ranked_df = candidates_df.withColumn("_rank", row_number().over(block_window))
    sorted_df = ranked_df.sortWithinPartitions(*keys, "_block", "_time_us")
    return sorted_df.mapInArrow(select_anchors, sorted_df.schema).drop("_rank")


def _compute_block_transitions(
    candidates_df: DataFrame, keys: list[str], size_us: int
) -> DataFrame:
    """Return each block's possible entry points, with the final ``_until_us`` reached from each.

    The window active on entry opened before the block's first candidate, so it covers less than
    ``size_us`` of the block. Only the candidates in that range and the first one after it can be entries.
    """

    def compute_transitions(block: pa.Table) -> pa.Table:
        block = block.sort_by("_time_us")
        starts = block["_time_us"].to_numpy()
        ends = block["_until_us"].to_numpy()
        successor = np.searchsorted(starts, ends, side="right")
        last_anchor = np.where(
            successor < len(starts), successor, np.arange(len(starts))
        )
        while not np.array_equal(next_anchor := last_anchor[last_anchor], last_anchor):
            last_anchor = next_anchor
        num_entries = np.searchsorted(starts, starts[0] + size_us, side="right") + 1
        exit_times = pa.array(ends[last_anchor[:num_entries]])
        return (
            block.slice(0, num_entries)
            .drop_columns("_until_us")
            .append_column("_until_us", exit_times)
        )

    projected_df = candidates_df.select(*keys, "_block", "_time_us", "_until_us")
    return projected_df.groupBy(*keys, "_block").applyInArrow(
        compute_transitions, projected_df.schema
    )
