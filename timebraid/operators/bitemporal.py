"""Bitemporal join on valid time (when a change took effect) and system time (when it became known)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    coalesce,
    col,
    explode,
    isnotnull,
    lit,
    max_by,
    struct,
    transform,
)

from timebraid.functions.clock import to_sortable_long
from timebraid.operators.lookup import look_up, table_join
from timebraid.operators.side import Keys, Side, normalize_keys
from timebraid.operators.timeline import Timeline, closest, count_of
from timebraid.sources.scratch import stage


def bitemporal_join(
    events: Side, changes: Side, on: Keys, known_by: str, known_at: str
) -> DataFrame:
    """Run a left ``table_join`` using only changes with ``known_at`` at or before the event's ``known_by``.

    A plain table join resolves most events, because their latest preceding change was known by the
    cutoff. The rest are resolved with a logarithmic number of additional lookups, which avoids
    comparing them with every change for their key.
    """
    keys = normalize_keys(on)
    cutoff = to_sortable_long(events.rows, known_by)
    known_time = to_sortable_long(changes.rows, known_at)
    as_of_df = stage(table_join(events, changes, keys, "left"))
    is_after_cutoff = coalesce(
        col(changes.name)[known_at] > col(events.name)[known_by], lit(False)
    )
    unresolved_df = as_of_df.where(is_after_cutoff).select(f"{events.name}.*")
    num_bits = unresolved_df.count().bit_length()
    if num_bits == 0:
        return as_of_df

    def build_timeline_points(
        side: Side, df: DataFrame, system_time: Column, is_event: bool
    ) -> DataFrame:
        return df.select(
            *keys,
            system_time.alias("_known"),
            lit(is_event).alias("_is_event"),
            F.hash(side.time, *side.sequence).alias("_tie"),
            side.record.alias("_event" if is_event else "_change"),
        )

    # Rank each key's unresolved events by cutoff. A change's rank is the number of events whose
    # cutoff it missed, so it is visible to all events with a higher rank.
    points_df = build_timeline_points(events, unresolved_df, cutoff, True).unionByName(
        build_timeline_points(changes, changes.matchable(keys), known_time, False),
        allowMissingColumns=True,
    )
    is_event = col("_is_event")
    rank = col("_number")
    bit_prefix = col("_branch")
    timeline = Timeline.of(points_df, keys, ["_known", "_is_event", "_tie"])
    counts_df = timeline.with_running(
        _number=count_of(is_event), _later=count_of(is_event).after()
    ).rows
    ranked_df = stage(
        counts_df.where(is_event | isnotnull("_later")).fillna(0, "_number")
    )

    # One rank is lower than another if and only if it has a 0 at the highest differing bit. Changes are
    # therefore indexed by their 0 bits and events probe by their 1 bits, each prefixed with all higher
    # bits. Each visible change appears in exactly one of an event's lookups, and other changes in none.
    probes_df = ranked_df.where(is_event).select(
        "_event.*", rank, _explode_bit_prefixes(rank, num_bits, 1)
    )
    indexed_changes_df = ranked_df.where(~is_event).select(
        "_change.*", rank, "_later", _explode_bit_prefixes(rank, num_bits, 0)
    )
    candidates_df = look_up(
        events.with_rows(probes_df),
        changes.with_rows(indexed_changes_df.where(bit_prefix <= rank + col("_later"))),
        [*keys, "_branch"],
        _change=closest(changes.record),
    )
    sort_key = struct(
        *(col("_change")[name] for name in (changes.time, *changes.sequence))
    )
    resolved_df = candidates_df.groupBy(*keys, rank).agg(
        any_value(events.record).alias("_event"),
        max_by("_change", sort_key).alias("_change"),
    )
    return as_of_df.where(~is_after_cutoff).union(
        resolved_df.select("_event", "_change")
    )


def _explode_bit_prefixes(rank: Column, num_bits: int, bit_value: int) -> Column:
    """Emit one row per bit of ``rank`` equal to ``bit_value``, holding the higher bits followed by a 1."""
    masks = lit([1 << bit for bit in range(num_bits)]).cast("array<bigint>")
    matching_masks = F.filter(
        masks, lambda mask: rank.bitwiseAND(mask) == mask * bit_value
    )
    return explode(
        transform(matching_masks, lambda mask: rank.bitwiseAND(-mask).bitwiseOR(mask))
    ).alias("_branch")
