"""Compact a changelog to the latest record per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import max_by, struct

from timebraid.operators.side import Keys, normalize_keys


def keep_latest(
    changes_df: DataFrame, on: Keys, sequence: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the latest row per key by ``sequence``, with optional aggregates over all of the key's rows.

    Partial aggregation runs before the shuffle, so a hot key shuffles only one row per task. On a
    streaming DataFrame this is a stateful aggregation and should be written in update mode.
    """
    keys = normalize_keys(on)
    payload = struct(*(name for name in changes_df.columns if name not in keys))
    latest_df = changes_df.groupBy(*keys).agg(
        max_by(payload, struct(*sequence)).alias("_latest"),
        *(agg.alias(name) for name, agg in aggregates.items()),
    )
    return latest_df.select(*keys, "_latest.*", *aggregates).select(
        *changes_df.columns, *aggregates
    )
