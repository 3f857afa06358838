"""Interval join of records that share a key and fall within a time window of each other.

Joining on the key alone would compare all of a key's records with each other in one task. Adding a
time bucket to the join key limits comparisons to nearby records and distributes a hot key across
its buckets. Bursts that skew a single bucket are detected by sampling and then salted.
"""

from collections import defaultdict
from collections.abc import Collection, Mapping
from dataclasses import dataclass, field
from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    isnull,
    lit,
    pmod,
    sequence,
    timestamp_micros,
    when,
)

from timebraid.functions.clock import floor_to, to_micros
from timebraid.model import JOIN_WINDOW, NO_GRACE
from timebraid.operators.side import Keys, Side, normalize_keys, validate_join_type
from timebraid.operators.slicing import key_hash, estimate_slice_counts


def window_join(
    left: Side,
    right: Side,
    on: Keys,
    within: timedelta = JOIN_WINDOW,
    how: str = "inner",
    grace: timedelta = NO_GRACE,
    salts: int = 1,
    hot_keys: Collection[int] | None = None,
) -> DataFrame:
    """Return one row per pair of records that share a key and are at most ``within`` apart in either direction.

    A ``left`` join also emits each unmatched left record once; ``outer`` does so for both sides. Null keys
    and timestamps never match. The result has one struct column per side, null for a missing side.

    Batch inputs are joined in full. Streaming inputs get a watermark that accepts records up to
    ``within + grace`` late; unmatched records are emitted once the watermark has passed their window.
    Streams cannot be sampled for skew. Instead, ``salts`` distributes each key's left records across that
    many tasks, at the cost of replicating each right record to all of them. To salt only some keys, pass
    ``hot_keys``, the result of ``find_hot_key_hashes`` on data representative of the left side.
    """
    validate_join_type(how, "inner", "left", "outer")
    if within < timedelta(0) or grace < timedelta(0):
        raise ValueError("within and grace must not be negative")
    if salts < 1:
        raise ValueError("salts must be at least 1")
    if left.rows.isStreaming != right.rows.isStreaming:
        raise ValueError("both sides must be batch or both must be streaming")
    buckets = _TimeBuckets(normalize_keys(on), within, grace)
    should_sample = salts == 1 and not left.rows.isStreaming
    fixed_salt = _SaltConfig(salts, hot_keys=hot_keys)
    left_salt, right_salt = (
        buckets.find_bursts(left, right)
        if should_sample
        else (fixed_salt, _SaltConfig())
    )

    def append_unmatched(
        joined_df: DataFrame, side: Side, other: Side, salt: _SaltConfig
    ) -> DataFrame:
        unmatched_df = buckets.unmatched(side, other, salt).select(
            side.record.alias(side.name)
        )
        return joined_df.unionByName(unmatched_df, allowMissingColumns=True)

    # A record replicated to a second bucket or across the other side's salts would be reported as
    # unmatched once per copy, so a replicated side's unmatched records are computed separately.
    use_left_join = how != "inner" and not right_salt
    joined_df = buckets.join(
        left, right, "left" if use_left_join else "inner", left_salt, right_salt
    )
    if how != "inner" and not use_left_join:
        joined_df = append_unmatched(joined_df, left, right, left_salt)
    return (
        append_unmatched(joined_df, right, left, right_salt)
        if how == "outer"
        else joined_df
    )


def read_buffered_left_records(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Read the left records buffered in the state store of a stopped inner or left streaming ``window_join``."""
    return (
        spark.read.format("statestore")
        .option("joinSide", "left")
        .load(checkpoint)
        .select("value._left.*")
    )


def without_partner(side: Side, other: Side, on: Keys, within: timedelta) -> DataFrame:
    """Return the rows of a batch ``side`` with no match in ``other``, without materializing pairs (anti join)."""
    buckets = _TimeBuckets(normalize_keys(on), within)
    return buckets.unmatched(side, other, *buckets.find_bursts(side))


@dataclass(frozen=True)
class _SaltConfig:
    """Salt counts for one join side: ``bursts`` maps (key, bucket) hashes to counts, and ``ways`` is the default.

    If ``hot_keys`` is set, only those keys are salted.
    """

    ways: int = 1
    bursts: Mapping[int, int] = field(default_factory=dict)
    hot_keys: Collection[int] | None = None

    def __bool__(self) -> bool:
        return self.ways > 1 or bool(self.bursts)

    def ways_in(self, bucket_hash: Column) -> Column:
        """Return the salt count for a (key, bucket) hash.

        Burst counts are rounded up to powers of two so that a few set lookups cover any number of bursts.
        """
        hashes_by_count = defaultdict(list)
        for burst_hash, required_salts in self.bursts.items():
            hashes_by_count[1 << (required_salts - 1).bit_length()].append(burst_hash)
        return coalesce(
            *(
                when(bucket_hash.isin(hashes), count)
                for count, hashes in hashes_by_count.items()
            ),
            lit(self.ways),
        )


@dataclass(frozen=True)
class _TimeBuckets:
    """Time buckets just over ``2 * within`` wide, so that a record's window overlaps at most two of them."""

    keys: list[str]
    within: timedelta
    grace: timedelta = NO_GRACE

    def find_bursts(self, *sides: Side) -> list[_SaltConfig]:
        """Derive salt configs for one or two sides from a single sample. The hash's unused low bit encodes the side."""
        point_dfs = [
            side.matchable(self.keys).select(
                (self._cell(side, side.time_us) + index).alias("cell"),
                F.hash(side.time, *side.sequence).alias("row"),
            )
            for index, side in enumerate(sides)
        ]
        salt_counts = estimate_slice_counts(
            reduce(DataFrame.union, point_dfs), col("cell"), ["row"]
        )
        bursts_by_side = [
            {
                tagged_hash - i: count
                for tagged_hash, count in salt_counts.items()
                if tagged_hash % 2 == i
            }
            for i in range(len(sides))
        ]
        return [_SaltConfig(bursts=bursts) for bursts in bursts_by_side]

    def join(
        self,
        left: Side,
        right: Side,
        how: str,
        left_salt: _SaltConfig,
        right_salt: _SaltConfig,
    ) -> DataFrame:
        """Run an inner or left join, replicating each right record to every bucket its window overlaps."""
        within_us = to_micros(self.within)
        left_df = left.rows.withColumns(
            {
                "_left": left.record,
                "_at": left.time_us,
                "_bucket": self._of(left.time_us),
            }
        )
        right_df = right.matchable(self.keys).withColumns(
            {"_right": right.record, "_other_at": right.time_us}
        )
        right_df = right_df.withColumn(
            "_bucket", self._each(right.time_us - within_us, right.time_us + within_us)
        )
        left_df, right_df = self._salted(
            left, left_df, right_df, left_salt, "_left_salt"
        )
        right_df, left_df = self._salted(
            right, right_df, left_df, right_salt, "_right_salt"
        )

        tolerance = within_us
        if left_df.isStreaming:
            # Spark can only derive state eviction bounds from a condition on timestamps and an interval.
            left_df = self._watermarked(left_df, "_at")
            right_df = self._watermarked(right_df, "_other_at")
            tolerance = self.within
        time_condition = col("_other_at").between(
            col("_at") - tolerance, col("_at") + tolerance
        )
        joined_df = self._in_cells(
            left_df, right_df, ["_right", "_other_at"], time_condition, how
        )
        return joined_df.select(
            col("_left").alias(left.name), col("_right").alias(right.name)
        )

    def unmatched(self, side: Side, other: Side, salt: _SaltConfig) -> DataFrame:
        """Return the rows of ``side`` with no match in ``other``.

        The windows of the ``other`` rows in one bucket form a contiguous interval. In batch mode they are
        merged into that interval first, so each row of ``side`` is compared with at most three intervals.
        """
        if side.rows.isStreaming:
            pruned_other = other.with_rows(other.rows.select(*self.keys, other.time))
            return (
                self.join(side, pruned_other, "left", salt, _SaltConfig())
                .where(isnull(other.name))
                .select(f"{side.name}.*")
            )
        within_us = to_micros(self.within)
        intervals_df = (
            other.matchable(self.keys)
            .groupBy(*self.keys, self._of(other.time_us).alias("_home"))
            .agg(
                (F.min(other.time_us) - within_us).alias("_from"),
                (F.max(other.time_us) + within_us).alias("_to"),
            )
            .withColumn("_bucket", self._each(col("_from"), col("_to")))
        )
        df = side.rows.withColumn("_bucket", self._of(side.time_us))
        df, intervals_df = self._salted(side, df, intervals_df, salt, "_left_salt")
        time_condition = side.time_us.between(col("_from"), col("_to"))
        return self._in_cells(
            df, intervals_df, ["_from", "_to"], time_condition, "left_anti"
        ).select(*side.rows.columns)

    def _of(self, time_us: Column) -> Column:
        return floor_to(time_us, 2 * to_micros(self.within) + 1)

    def _each(self, start_us: Column, end_us: Column) -> Column:
        width = lit(2 * to_micros(self.within) + 1).cast("bigint")
        return explode(sequence(self._of(start_us), self._of(end_us), width))

    def _typed_keys(self, side: Side) -> list[Column]:
        """Cast the join keys to their types in ``side`` so that both sides hash them identically."""
        return [col(key).try_cast(side.rows.schema[key].dataType) for key in self.keys]

    def _cell(self, side: Side, time_us: Column) -> Column:
        """Hash the join key and time bucket."""
        return key_hash([*self._typed_keys(side), self._of(time_us)])

    def _salted(
        self,
        side: Side,
        side_df: DataFrame,
        other_df: DataFrame,
        salt: _SaltConfig,
        salt_col: str,
    ) -> tuple[DataFrame, DataFrame]:
        """Assign one salt to each ``side_df`` row and replicate each ``other_df`` row across its bucket's salts."""
        if not salt:
            return side_df, other_df
        num_salts = salt.ways_in(self._cell(side, col("_bucket")))
        if salt.hot_keys is not None:
            num_salts = when(
                key_hash(self._typed_keys(side)).isin(list(salt.hot_keys)), num_salts
            ).otherwise(1)
        return (
            side_df.withColumn(
                salt_col, pmod(F.hash(side.time, *side.sequence), num_salts)
            ),
            other_df.withColumn(salt_col, explode(sequence(lit(0), num_salts - 1))),
        )

    def _in_cells(
        self,
        left_df: DataFrame,
        right_df: DataFrame,
        right_cols: list[str],
        time_condition: Column,
        how: str,
    ) -> DataFrame:
        """Join on bucket, key and any salts. The bucket comes first so the sort mostly compares integers."""
        key_aliases = {"_bucket": "_other_bucket"} | {
            key: f"_other_key_{key}" for key in self.keys
        }
        key_aliases |= {
            name: f"_other{name}"
            for name in ("_left_salt", "_right_salt")
            if name in left_df.columns
        }
        renamed_df = right_df.select(
            *right_cols,
            *(col(name).alias(alias) for name, alias in key_aliases.items()),
        )
        return left_df.join(
            renamed_df,
            [
                *(col(name) == col(alias) for name, alias in key_aliases.items()),
                time_condition,
            ],
            how,
        )

    def _watermarked(self, df: DataFrame, time_us_col: str) -> DataFrame:
        # A record exactly at the watermark is dropped, so add one millisecond to the delay.
        delay = f"{to_micros(self.within + self.grace) // 1000 + 1} milliseconds"
        return df.withColumn(time_us_col, timestamp_micros(time_us_col)).withWatermark(
            time_us_col, delay
        )
