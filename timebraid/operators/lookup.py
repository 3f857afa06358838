"""Point-in-time lookups: query another input as of each record's timestamp.

Both inputs are unioned into one timeline per key, so a lookup costs one shuffle and a sort, however
long a key's history is. Candidate row pairs are never materialized.
"""

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    isnotnull,
    least,
    lit,
    pmod,
    struct,
    when,
)

from timebraid.functions.clock import (
    MIN_TIMESTAMP_US,
    floor_to,
    to_micros,
    to_sortable_long,
)
from timebraid.operators.latest import keep_latest
from timebraid.operators.side import Keys, Side, normalize_keys, validate_join_type
from timebraid.operators.timeline import RunningAggregate, Timeline, closest, count_of


def look_up(
    left: Side, right: Side, on: Keys, **aggregates: RunningAggregate
) -> DataFrame:
    """For each left row, add aggregates over the right rows with the same key.

    By default an aggregate covers the right rows at or before the left row's time; with
    ``after()`` it covers the later ones. With no key columns, all right rows are considered.
    """
    keys = normalize_keys(on)
    sequence_length = max(len(left.sequence), len(right.sequence))
    left_sort_columns = _build_sort_columns(left, sequence_length, is_probe=True)
    probes_df = left.rows.withColumns(left_sort_columns)
    right_df = right.matchable(keys).select(
        *keys,
        *(
            column.alias(name)
            for name, column in _build_sort_columns(
                right, sequence_length, is_probe=False
            ).items()
        ),
        *(agg.column.alias(f"_fact_{name}") for name, agg in aggregates.items()),
    )
    combined_df = probes_df.unionByName(right_df, allowMissingColumns=True)
    timeline = Timeline.of(combined_df, keys, list(left_sort_columns)).with_running(
        **{name: agg.of(f"_fact_{name}") for name, agg in aggregates.items()}
    )
    return timeline.rows.where("_is_probe").select(
        *left.rows.columns,
        *(when(isnotnull(left.time), col(name)).alias(name) for name in aggregates),
    )


def table_join(events: Side, changes: Side, on: Keys, how: str = "inner") -> DataFrame:
    """Join each event to its key's latest record in ``changes`` as of the event time.

    The match is the change with the greatest time and sequence at or before the event, with no age
    limit. Unmatched events are dropped by an ``inner`` join and kept by a ``left`` join. The result
    has one struct column per side.
    """
    validate_join_type(how, "inner", "left")
    lookup_df = look_up(events, changes, on, _current=closest(changes.record))
    joined_df = lookup_df.select(
        events.record.alias(events.name), col("_current").alias(changes.name)
    )
    return joined_df.where(isnotnull(changes.name)) if how == "inner" else joined_df


def nearest_join(left: Side, right: Side, on: Keys, within: timedelta) -> DataFrame:
    """Join each left row to its key's nearest right row in time, or to null if the gap exceeds ``within``.

    Ties are broken by the earlier time, then by the greatest sequence. The result
    has one struct column per side.
    """
    deduplicated_df = keep_latest(
        right.rows, [*normalize_keys(on), right.time], right.sequence
    )
    candidate = closest(struct(right.time_us.alias("at"), right.record.alias("record")))
    lookup_df = look_up(
        left,
        Side(deduplicated_df, right.name, right.time),
        on,
        _behind=candidate,
        _ahead=candidate.after(),
    )
    backward_gap = left.time_us - col("_behind.at")
    forward_gap = col("_ahead.at") - left.time_us
    min_gap = least(backward_gap, forward_gap, lit(to_micros(within)))
    nearest = when(backward_gap == min_gap, col("_behind")).when(
        forward_gap == min_gap, col("_ahead")
    )
    return lookup_df.select(
        left.record.alias(left.name), nearest["record"].alias(right.name)
    )


def window_aggregate(
    left: Side,
    right: Side,
    on: Keys,
    start: timedelta,
    end: timedelta,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """For each left row, add sums, counts, minima or maxima over the right rows in a time range.

    A right row is included if it has the same key and is between ``start`` and ``end`` after the left
    row, inclusive; negative offsets look back. An empty range aggregates to null.

    Time is bucketed into blocks as long as the range, so each range spans the tail of one block and
    the head of the next. Overlaying the two blocks reduces this to a single bidirectional lookup.
    The cost is linear regardless of how many rows a range holds, and since nothing is
    subtracted, a large value outside the range cannot cause precision loss in a sum.
    """
    if start > end:
        raise ValueError("start must not lie after end")
    if any(agg.kind == "closest" for agg in aggregates.values()):
        raise ValueError("a range has no closest value; use nearest_join")
    block_size_us = to_micros(end - start) + 1

    range_start = left.time_us + to_micros(start)
    probes_df = left.rows.withColumns(
        {
            "_block": floor_to(range_start, block_size_us),
            "_phase": pmod(range_start, lit(block_size_us)) - 1,
        }
    )

    def assign_blocks(part: str, shift_us: int) -> DataFrame:
        return right.rows.withColumns(
            {
                "_block": floor_to(right.time_us, block_size_us) - shift_us,
                "_phase": pmod(right.time_us, lit(block_size_us)),
                **{f"_{part}_{name}": agg.column for name, agg in aggregates.items()},
            }
        )

    right_df = assign_blocks("tail", 0).unionByName(
        assign_blocks("head", block_size_us), allowMissingColumns=True
    )
    lookup_df = look_up(
        replace(left, rows=probes_df, time="_phase"),
        replace(right, rows=right_df, time="_phase"),
        [*normalize_keys(on), "_block"],
        **{
            f"_head_{name}": agg.of(f"_head_{name}") for name, agg in aggregates.items()
        },
        **{
            f"_tail_{name}": agg.of(f"_tail_{name}").after()
            for name, agg in aggregates.items()
        },
    )
    return lookup_df.select(
        *left.rows.columns,
        *(
            agg.merge(col(f"_tail_{name}"), col(f"_head_{name}")).alias(name)
            for name, agg in aggregates.items()
        ),
    )


def count_between(
    ranges_df: DataFrame, first: Column, last: Column, right: Side, on: Keys, name: str
) -> DataFrame:
    """For each distinct row of ``ranges_df``, add the count of right rows between ``first`` and ``last``.

    The bounds are inclusive integers in the right side's time unit. Ranges may differ in
    length and may overlap: each count is the difference of two running counts.
    """
    bounds = array(
        struct((first - 1).alias("_end"), lit(-1).alias("_sign")),
        struct(last.alias("_end"), lit(1).alias("_sign")),
    )
    probes_df = ranges_df.select("*", F.hash("*").alias("_tie"), inline(bounds))
    counts_df = look_up(
        Side(probes_df, "range", "_end", ["_tie"]), right, on, _seen=count_of()
    )
    range_count = coalesce(F.sum(col("_sign") * col("_seen")), lit(0))
    return counts_df.groupBy(*ranges_df.columns).agg(range_count.alias(name))


def _build_sort_columns(
    side: Side, sequence_length: int, is_probe: bool
) -> dict[str, Column]:
    """Build the sort columns shared by both sides. On equal timestamps, the right side sorts first."""
    min_timestamp = lit(MIN_TIMESTAMP_US)
    sequence = [
        coalesce(to_sortable_long(side.rows, name), min_timestamp)
        for name in side.sequence
    ]
    sequence += [min_timestamp] * (sequence_length - len(sequence))
    return {
        "_at": coalesce(side.time_us, min_timestamp),
        "_is_probe": lit(is_probe),
        **{f"_sequence{index}": column for index, column in enumerate(sequence)},
    }
