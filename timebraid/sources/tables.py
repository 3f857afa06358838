"""Parquet tables with idempotent writes, which can be retried without duplicating or losing rows.

A write goes to a hidden staging folder and is committed by a rename, so readers never see partial
output. It is skipped if its target folder already exists. As with Spark's streaming checkpoints, the
file system must support atomic renames, and a table must have only one writer at a time.
"""

import re
import uuid
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when
from pyspark.sql.types import LongType, StructField, StructType

from timebraid.operators.latest import keep_latest
from timebraid.sources.folder import Folder, Schema

# A task that writes to several tables keeps a file open for each, instead of sorting its rows by table.
# Each open file buffers a row group, so row groups are small: too small to benefit from dictionary encoding.
CONCURRENT_WRITE_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "16"}
_CONCURRENT_WRITE_OPTIONS = {
    "parquet.block.size": str(4 << 20),
    "parquet.enable.dictionary": "false",
}

_VERSION_FIELD = StructField("_version", LongType())


class AppendTable:
    """An append-only table made up of named parts, each of which is committed once.

    If the table is partitioned, a part's name is the value of the first ``partition_by`` column.
    ``options`` are passed to the Parquet writer.
    """

    def __init__(
        self,
        folder: Folder,
        schema: Schema,
        partition_by: Sequence[str] = (),
        **options: str,
    ):
        self.folder, self.options = folder, options
        self.schema = _to_struct_type(schema)
        self.partition_by = list(partition_by)

    def part(self, name: str) -> Folder:
        """Validate a part name and return its folder."""
        if not re.fullmatch(r"[A-Za-z0-9][\w.-]*", name):
            raise ValueError(
                f"a part's name must be letters and digits, joined by '.', '-' or '_': {name!r}"
            )
        return self.folder / (
            f"{self.partition_by[0]}={name}" if self.partition_by else name
        )

    def parts(self) -> list[str]:
        """Return the sorted names of the committed parts."""
        return [name.rpartition("=")[2] for name in self.folder.names()]

    def has(self, part: str) -> bool:
        """Return whether the part has been committed."""
        return self.part(part).exists()

    def append(self, rows: DataFrame, part: str) -> bool:
        """Append ``rows`` unless the part already exists, and return whether they were written."""
        is_new = not self.has(part)
        if is_new:
            self.prepare(rows).move_to(self.part(part))
        return is_new

    def append_if_any(self, rows: DataFrame, part: str) -> None:
        """Like ``append``, but never create an empty part. Intended for staged DataFrames that are usually empty."""
        if not rows.isEmpty():
            self.append(rows, part)

    def append_parts(self, rows: DataFrame) -> None:
        """Write several parts of a partitioned table in one pass and commit them in order, skipping existing ones."""
        staging_folder = _write_to_staging(
            rows.select(*self.schema.names),
            self.folder,
            self.partition_by,
            **self.options,
        )
        for name in staging_folder.names():
            if not (self.folder / name).exists():
                (staging_folder / name).move_to(self.folder / name)
        staging_folder.remove()

    def prepare(self, rows: DataFrame) -> Folder:
        """Write a part's rows to a staging folder that is hidden from readers."""
        stored_columns = [
            name for name in self.schema.names if name not in self.partition_by[:1]
        ]
        return _write_to_staging(
            rows.select(*stored_columns),
            self.folder,
            self.partition_by[1:],
            **self.options,
        )

    def read(self) -> DataFrame:
        """Read all committed rows."""
        if not self.folder.exists():
            return create_empty_df(self.folder.spark, self.schema)
        reader = self.folder.spark.read.schema(self.schema).option(
            "recursiveFileLookup", not self.partition_by
        )
        return reader.parquet(self.folder.path).select(*self.schema.names)

    def read_stream(self) -> DataFrame:
        """Read the table as a stream from the beginning. Parts are never split across micro-batches."""
        return self.folder.read_stream(self.schema)


class _Version(NamedTuple):
    number: int
    kind: str

    @property
    def name(self) -> str:
        return f"{self.number:012d}.{self.kind}"


class VersionedTable:
    """A table whose numbered versions either replace its rows or upsert them by key.

    A job numbers versions by its own unit of work, such as a micro-batch or a day, and reads the
    table as it was before that version. A retry therefore reads and writes the same rows.

    An upsert stores only the changed rows, which are merged on read. ``compact`` removes that read
    overhead. Superseded versions are deleted only if this instance wrote them.
    """

    KEPT_SNAPSHOTS = 2

    def __init__(self, folder: Folder, schema: Schema, key: Sequence[str] = ()):
        self.folder = folder
        self.schema = _to_struct_type(schema)
        self.key = list(key)
        self._written: list[_Version] = []

    @property
    def last_version(self) -> int:
        """The latest version number, or -1 if the table has never been written."""
        return max((version.number for version in self._versions()), default=-1)

    def read(
        self,
        before: int | None = None,
        only: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Read the table as of the latest version, or the latest one below ``before``.

        ``only`` filters the stored rows before they are merged, to avoid shuffling the
        whole table. For any given key, it must keep all rows or drop all rows.
        """
        paths = [(self.folder / version.name).path for version in self._current(before)]
        if not paths:
            return create_empty_df(self.folder.spark, self.schema)
        stored_df = self.folder.spark.read.schema(
            StructType([*self.schema, _VERSION_FIELD])
        ).parquet(*paths)
        if only:
            stored_df = only(stored_df)
        if len(paths) > 1:
            stored_df = keep_latest(stored_df, self.key, [_VERSION_FIELD.name])
        return stored_df.select(*self.schema.names)

    def replace(self, rows: DataFrame, version: int | None = None) -> None:
        """Overwrite the table with ``rows``, unless it has already reached ``version``."""
        self._write(rows, version, "snapshot")

    @staticmethod
    def replace_together(
        tables: Mapping[str, "VersionedTable"], rows: DataFrame, routing_column: str
    ) -> None:
        """Overwrite several tables that share a schema in one pass over ``rows``.

        ``routing_column`` holds the key in ``tables`` of each row's target table. Keys must be plain
        words, as they become partition folder names. Best run under ``CONCURRENT_WRITE_SETTINGS``.
        """
        first_table = next(iter(tables.values()))
        versions = {
            name: _Version(table.last_version + 1, "snapshot")
            for name, table in tables.items()
        }
        version_number = coalesce(
            *(
                when(col(routing_column) == name, version.number)
                for name, version in versions.items()
            )
        )
        versioned_df = rows.select(
            *first_table.schema.names,
            version_number.cast("bigint").alias(_VERSION_FIELD.name),
            routing_column,
        )
        staging_folder = _write_to_staging(
            versioned_df,
            first_table.folder,
            [routing_column],
            **_CONCURRENT_WRITE_OPTIONS,
        )
        for name, table in tables.items():
            partition_folder = staging_folder / f"{routing_column}={name}"
            if partition_folder.exists():
                table._adopt(partition_folder, versions[name])
            else:
                table.replace(create_empty_df(table.folder.spark, table.schema))
        staging_folder.remove()

    def upsert(self, rows: DataFrame, version: int | None = None) -> None:
        """Upsert ``rows``, which must be unique by key, unless the table has already reached ``version``."""
        if not self.key:
            raise ValueError("a table without a key can only be replaced")
        self._write(rows, version, "upsert" if self._versions() else "snapshot")

    def compact(self) -> None:
        """Snapshot the merged rows at the latest version. This rewrites the table, so no job runs it automatically."""
        versions = self._current()
        if len(versions) > 1:
            self._commit(self.read(), _Version(versions[-1].number, "snapshot"))

    def _versions(self) -> list[_Version]:
        name_parts = (name.partition(".") for name in self.folder.names())
        return [_Version(int(number), kind) for number, _, kind in name_parts]

    def _current(self, before: int | None = None) -> list[_Version]:
        """Return the latest snapshot and the upserts that follow it, among the versions below ``before``."""
        versions = [v for v in self._versions() if before is None or v.number < before]
        snapshot = max((v for v in versions if v.kind == "snapshot"), default=None)
        return (
            [snapshot, *(v for v in versions if v.number > snapshot.number)]
            if snapshot
            else []
        )

    def _write(self, rows: DataFrame, version_number: int | None, kind: str) -> None:
        last_version = self.last_version
        if version_number is None or version_number > last_version:
            self._commit(
                rows,
                _Version(
                    last_version + 1 if version_number is None else version_number, kind
                ),
            )

    def _commit(self, rows: DataFrame, version: _Version) -> None:
        versioned_df = rows.select(
            *self.schema.names,
            lit(version.number).cast("bigint").alias(_VERSION_FIELD.name),
        )
        self._adopt(_write_to_staging(versioned_df, self.folder), version)

    def _adopt(self, staging_folder: Folder, version: _Version) -> None:
        staging_folder.move_to(self.folder / version.name)
        self._written.append(version)

        snapshots = [v for v in self._written if v.kind == "snapshot"]
        while (
            len(snapshots) >= self.KEPT_SNAPSHOTS
            and self._written[0] != snapshots[-self.KEPT_SNAPSHOTS]
        ):
            (self.folder / self._written.pop(0).name).remove()


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer recognises as empty."""
    return (
        spark.range(0)
        .select(*(lit(None).cast(field.dataType).alias(field.name) for field in schema))
        .limit(0)
    )


def _write_to_staging(
    rows: DataFrame, table: Folder, partition_by: Sequence[str] = (), **options: str
) -> Folder:
    staging_folder = table / "_pending" / uuid.uuid4().hex
    try:
        rows.write.options(**options).partitionBy(*partition_by).parquet(
            staging_folder.path
        )
    except Exception:
        staging_folder.remove()
        raise
    return staging_folder


def _to_struct_type(schema: Schema) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema
