"""The join input specification shared by all temporal operators."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import isnotnull, struct

from timebraid.functions.clock import to_sortable_long

Keys = str | Sequence[str]


@dataclass(frozen=True, eq=False)
class Side:
    """One input of a temporal join.

    Attributes:
        rows: The input records. Columns other than keys, time and sequence pass through unchanged.
        name: The name of the struct column that holds this side's record in the join result.
        time: The time column. A record with a null time never matches.
        sequence: Time or integer columns that break ties between records with the same key and time,
            nulls first. They also let a burst at a single timestamp be distributed across tasks.
    """

    rows: DataFrame
    name: str
    time: str
    sequence: Sequence[str] = ()

    @property
    def time_us(self) -> Column:
        """The record's time in epoch microseconds."""
        return to_sortable_long(self.rows, self.time)

    @property
    def record(self) -> Column:
        """The whole record as a struct."""
        return struct(*self.rows.columns)

    def with_rows(self, rows: DataFrame) -> Side:
        """Return a copy of this side with ``rows`` replaced."""
        return replace(self, rows=rows)

    def matchable(self, keys: Sequence[str]) -> DataFrame:
        """Return the rows whose join keys and time are all non-null."""
        df = self.rows
        for name in (*keys, self.time):
            df = df.where(isnotnull(name))
        return df


def normalize_keys(on: Keys) -> list[str]:
    """Normalize one or more key column names to a list."""
    return [on] if isinstance(on, str) else list(on)


def validate_join_type(how: str, *allowed: str) -> None:
    """Raise ``ValueError`` if ``how`` is not an allowed join type."""
    if how not in allowed:
        raise ValueError(f"how must be one of {', '.join(allowed)}, not {how!r}")
