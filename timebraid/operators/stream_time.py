"""Stream time (the maximum event time seen so far) and late-record detection."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, greatest

from timebraid.functions.clock import to_micros, to_sortable_long
from timebraid.model import JOIN_WINDOW, NO_GRACE
from timebraid.operators.timeline import Timeline, max_of


def with_stream_time(
    df: DataFrame,
    time_col: str,
    arrival_order: Sequence[str],
    per: Sequence[str] = (),
    start: Column | None = None,
) -> DataFrame:
    """Add ``stream_ts``, the running maximum of ``time_col`` in arrival order, and ``lag_us``, the lag behind it.

    Stream time is tracked globally, or separately for each value of the ``per`` columns.
    ``start`` is the initial stream time before the first row.
    """
    if arrival_order and arrival_order[0] == time_col:
        # In event-time order, each row's own time is the running maximum, so no sort is needed.
        result_df = df.withColumn("stream_ts", col(time_col))
    else:
        result_df = (
            Timeline.of(df, per, arrival_order)
            .with_running(stream_ts=max_of(time_col))
            .rows
        )
    if start is not None:
        result_df = result_df.withColumn("stream_ts", greatest("stream_ts", start))
    return result_df.withColumn(
        "lag_us",
        to_sortable_long(result_df, "stream_ts")
        - to_sortable_long(result_df, time_col),
    )


def is_late(within: timedelta = JOIN_WINDOW, grace: timedelta = NO_GRACE) -> Column:
    """Return whether a row arrived after its window and grace period. A row exactly at the limit is on time."""
    return col("lag_us") > to_micros(within + grace)
