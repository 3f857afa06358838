"""How large a DataFrame is, and broadcasts that are backed by a measurement."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, octet_length, struct, to_json

from timebraid.sources.scratch import stage

BROADCAST_LIMIT_BYTES = 32 << 20


def estimate_size_bytes(rows: DataFrame) -> int:
    """The optimizer's guess from the sizes of the input files, which costs no job."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def measure_size_bytes(rows: DataFrame) -> int:
    """The exact size of the rows as JSON text, which takes a pass over them."""
    return rows.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0] or 0


def broadcast_if_small(
    rows: DataFrame, limit_bytes: int = BROADCAST_LIMIT_BYTES
) -> DataFrame:
    """Compute ``rows`` once, and mark it for broadcast if it is measured to be within the limit.

    The optimizer overestimates a small aggregate of a large table, and shuffles the other side of
    a join before it learns better. A result over the limit is left to an ordinary shuffled join.
    """
    staged = stage(rows)
    return broadcast(staged) if measure_size_bytes(staged) <= limit_bytes else staged
