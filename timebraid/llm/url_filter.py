"""Point-in-time filtering of captured URLs against the blocklists and allowlists in effect at fetch time.

Domain ownership changes, so current lists are not valid for older crawls. Dated entries are converted
to validity intervals, and an as-of join matches each capture to its interval. Skewed patterns with many
captures or entries are partitioned by time range, so they are never sorted in a single task.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    coalesce,
    col,
    concat_ws,
    explode,
    isnotnull,
    isnull,
    least,
    length,
    lit,
    size,
    split,
    transform,
    when,
    xxhash64,
)

from timebraid.llm.columns import columns_except, let, url_host, url_segments
from timebraid.operators.sizing import broadcast_if_small
from timebraid.operators.timeline import Timeline, closest
from timebraid.sources.scratch import stage

# In ascending order of priority; the highest priority wins ties between entries.
ACTIONS = ("remove", "allow", "block")

_PATTERN_COLUMNS = ["list_name", "host", "path"]


def validity_intervals(entries: DataFrame) -> DataFrame:
    """Convert a history of list entries into ``[valid_from, valid_to)`` validity intervals.

    ``entries`` has ``list_name``, ``pattern``, ``action``, ``effective_at`` and ``expires_at``. A pattern is a
    host, which also matches its subdomains, with an optional path, which also matches its subpaths. An entry
    is valid until it expires or is superseded by a later one for the same list and pattern; a null ``valid_to``
    means open-ended. Ties on ``effective_at`` are broken by highest action priority, then latest expiry.

    Entries missing a host, a known action or ``effective_at`` are dropped. A null list name becomes an empty string.
    """
    priority = array_position(lit(list(ACTIONS)), col("action"))
    parsed = entries.select(
        coalesce("list_name", lit("")).alias("list_name"),
        url_host("pattern").alias("host"),
        url_segments("pattern").alias("path"),
        "action",
        col("effective_at").cast("timestamp").alias("valid_from"),
        col("expires_at").cast("timestamp"),
    ).where((col("host") != "") & (priority > 0) & isnotnull("valid_from"))
    top_entry = F.max(F.struct(priority, isnull("expires_at"), "expires_at", "action"))
    changes = stage(
        parsed.groupBy(*_PATTERN_COLUMNS, "valid_from").agg(
            *_fields(top_entry, "action", "expires_at")
        )
    )
    history = (
        Timeline.of(changes, _PATTERN_COLUMNS, ["valid_from"])
        .with_running(replaced_at=closest("valid_from").after())
        .rows
    )
    intervals = history.select(
        *_PATTERN_COLUMNS,
        "action",
        "valid_from",
        least("expires_at", "replaced_at").alias("valid_to"),
    )
    return intervals.where(
        (col("action") != "remove") & _is_before("valid_from", "valid_to")
    )


def filter_captures(
    captures: DataFrame,
    intervals: DataFrame,
    url_column: str = "url",
    time_column: str = "fetched_at",
) -> DataFrame:
    """Add ``kept`` and the best matching entry: ``action``, ``list_name``, ``pattern``, ``valid_from`` and ``valid_to``.

    Among the entries active at fetch time, the longest host wins, then the longest path, then block over
    allow, then the list name that sorts last. ``kept`` is true unless that entry blocks the capture.
    Captures without a host or a timestamp match no entry. Each input row is returned exactly once, and
    existing columns with the added names are replaced.
    """
    url = captures[url_column]
    time = captures[time_column].cast("timestamp")
    fetches = captures.select(url.alias("url"), time.alias("time")).dropna().distinct()
    active = _join_active_entries(fetches, stage(intervals))

    pattern = concat_ws("/", "host", "path").alias("pattern")
    entry_cols = ["action", "list_name", "pattern", "valid_from", "valid_to"]
    best_match = F.max(F.struct(length("host"), size("path"), *entry_cols))
    matches = broadcast_if_small(
        active.select("*", pattern)
        .groupBy("url", "time")
        .agg(*_fields(best_match, *entry_cols))
    )
    return captures.join(
        matches, (url == matches["url"]) & (time == matches["time"]), "left"
    ).select(
        *columns_except(captures, [*entry_cols, "kept"]),
        *(matches[name] for name in entry_cols),
        (~matches["action"].eqNullSafe("block")).alias("kept"),
    )


def _join_active_entries(fetches: DataFrame, intervals: DataFrame) -> DataFrame:
    """As-of join each fetch to the latest interval of every matching pattern, dropping expired intervals."""
    # Generate URL path prefixes only at the depths that occur in the host's entries.
    host_depths = broadcast_if_small(
        intervals.select("list_name", "host", size("path").alias("depth")).distinct()
    )
    hosts = fetches.withColumn(
        "host", explode(let(split(url_host("url"), r"\."), _host_suffixes))
    )
    path_prefix = F.slice(url_segments("url"), 1, col("depth"))
    lookup_rows = hosts.join(host_depths, "host").select(
        "list_name", "host", path_prefix.alias("path"), "time", "url"
    )
    interval = F.struct("action", "valid_from", "valid_to").alias("interval")
    interval_rows = intervals.select(
        *_PATTERN_COLUMNS, col("valid_from").alias("time"), interval
    )

    # Interval rows have no URL, so their null tiebreaker sorts them before fetches with the same timestamp.
    tiebreaker = when(isnotnull("url"), xxhash64("url"))
    events = stage(
        lookup_rows.unionByName(interval_rows, allowMissingColumns=True).withColumn(
            "turn", tiebreaker
        )
    )
    joined = (
        Timeline.of(events, _PATTERN_COLUMNS, ["time", "turn"])
        .with_running(latest=closest("interval"))
        .rows
    )
    matches = joined.where(isnotnull("url") & isnotnull("latest")).select(
        "url", "time", *_PATTERN_COLUMNS, "latest.*"
    )
    return matches.where(_is_before("time", "valid_to"))


def _host_suffixes(labels: Column) -> Column:
    return transform(
        labels,
        lambda _, index: array_join(F.slice(labels, index + 1, size(labels)), "."),
    )


def _is_before(time_column: str, end_column: str) -> Column:
    return isnull(end_column) | (col(time_column) < col(end_column))


def _fields(struct: Column, *names: str) -> list[Column]:
    return [struct[name].alias(name) for name in names]
