"""Temporal joins for keyed event streams on Spark, in batch and streaming modes."""

from timebraid.model import Member, RecordFormat
from timebraid.operators.anchored import anchored_windows
from timebraid.operators.bitemporal import bitemporal_join
from timebraid.operators.decoding import decode
from timebraid.operators.latest import keep_latest
from timebraid.operators.lookup import (
    count_between,
    look_up,
    nearest_join,
    table_join,
    window_aggregate,
)
from timebraid.operators.match_counts import Trial, match_counts
from timebraid.operators.side import Side
from timebraid.operators.stream_time import is_late, with_stream_time
from timebraid.operators.timeline import (
    Timeline,
    closest,
    count_of,
    max_of,
    min_of,
    sum_of,
)
from timebraid.operators.window_join import window_join, without_partner

__all__ = [
    "Member",
    "RecordFormat",
    "Side",
    "Timeline",
    "Trial",
    "anchored_windows",
    "bitemporal_join",
    "closest",
    "count_between",
    "count_of",
    "decode",
    "is_late",
    "keep_latest",
    "look_up",
    "match_counts",
    "max_of",
    "min_of",
    "nearest_join",
    "sum_of",
    "table_join",
    "window_aggregate",
    "window_join",
    "with_stream_time",
    "without_partner",
]
