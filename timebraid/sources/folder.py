"""Folder operations on any Hadoop-compatible file system."""

from __future__ import annotations

from contextlib import closing
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

Schema = StructType | str


@dataclass(frozen=True)
class Folder:
    """Wraps a path or URI with the file system operations that jobs need."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    @cached_property
    def hadoop_path(self):
        """The path as a Hadoop ``Path`` object."""
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def file_system(self):
        """The Hadoop ``FileSystem`` for this path."""
        return self.hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self.file_system.exists(self.hadoop_path)

    def create(self) -> Folder:
        """Create the folder and its parents if they do not exist."""
        self.file_system.mkdirs(self.hadoop_path)
        return self

    def names(self) -> list[str]:
        """Return the sorted entry names, excluding those that Spark treats as hidden."""
        if not self.exists():
            return []
        names = (
            entry.getPath().getName()
            for entry in self.file_system.listStatus(self.hadoop_path)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def move_to(self, target: Folder) -> None:
        """Move the folder with a single rename; ``target`` must not already exist."""
        self.file_system.mkdirs(target.hadoop_path.getParent())
        if target.exists() or not self.file_system.rename(
            self.hadoop_path, target.hadoop_path
        ):
            raise OSError(f"could not move {self.path} to {target.path}")

    def remove(self) -> None:
        """Delete the folder recursively. Use only on folders that the caller created in the current run."""
        self.file_system.delete(self.hadoop_path, True)

    def read_text(self) -> str:
        """Read the contents of a small text file at this path."""
        with closing(self.file_system.open(self.hadoop_path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_bytes(self, content: bytes) -> None:
        """Write a small file at this path, which must not already exist."""
        with closing(self.file_system.create(self.hadoop_path, False)) as stream:
            stream.write(content)

    def read_stream(self, schema: Schema) -> DataFrame:
        """Read the folder's Parquet files recursively as a stream, starting from the earliest."""
        # A file may be renamed into place long after it was written, so effectively disable the age limit.
        reader = self.spark.readStream.schema(schema).options(
            recursiveFileLookup=True, maxFileAge="36500d"
        )
        return reader.parquet(self.create().path)

    def read(self, schema: Schema) -> DataFrame:
        """Read the folder's Parquet files with an explicit schema."""
        return self.spark.read.schema(schema).parquet(self.path)

    def write(
        self, rows: DataFrame, partition_by: str | None = None, **options: str
    ) -> DataFrame:
        """Write ``rows`` as a new Parquet table, and read it back."""
        rows.write.options(**options).parquet(self.path, partitionBy=partition_by)
        return self.read(rows.schema)
