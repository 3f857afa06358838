"""Scratch space in the shared folder that the cluster names in ``spark.checkpoint.dir``.

Intermediate results are written there as tables, so they outlive any executor. Every scratch
folder has a fresh name, and is removed when its scope or else the application ends.
"""

import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from timebraid.sources.folder import Folder

# Scratch tables are read a few times and discarded. Dictionary encoding takes a third of the write time
# for little gain, and small row groups let many tasks read a few large files in parallel.
SCRATCH_OPTIONS = {
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(4 << 20),
}
# For copies of whole logs. Adjacent ids and offsets are close in value, which suits Parquet v2 delta encoding.
COMPRESSED_OPTIONS = SCRATCH_OPTIONS | {
    "compression": "zstd",
    "parquet.writer.version": "v2",
}

_scoped_folders: ContextVar[list[Folder] | None] = ContextVar(
    "made_in_scope", default=None
)


def get_shared_folder(spark: SparkSession) -> Folder:
    """Return the cluster's shared folder; only a local session may fall back to a temporary one."""
    sc = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not path:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="timebraid-"))
        path = sc.getCheckpointDir()
    return Folder(spark, path)


def create_scratch_folder(spark: SparkSession, label: str) -> Folder:
    """Create an empty scratch folder for this run and register it for cleanup."""
    folder = (
        get_shared_folder(spark) / f"timebraid-{label}-{uuid.uuid4().hex}"
    ).create()
    created_folders = _scoped_folders.get()
    if created_folders is None:
        folder.file_system.deleteOnExit(folder.hadoop_path)
    else:
        created_folders.append(folder)
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Remove the scratch folders created inside the block when it exits."""
    created_folders: list[Folder] = []
    token = _scoped_folders.set(created_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in created_folders:
            folder.remove()


def stage(
    df: DataFrame,
    options: Mapping[str, str] = SCRATCH_OPTIONS,
    partition_by: str | None = None,
) -> DataFrame:
    """Materialize ``df`` and truncate its lineage; later scans read only the columns they need.

    Filters on ``partition_by`` benefit from partition pruning. Under ``CONCURRENT_WRITE_SETTINGS``
    the partitioned write needs no sort.
    """
    return (create_scratch_folder(df.sparkSession, "stage") / "rows").write(
        df, partition_by, **options
    )


def stage_with_metrics(
    df: DataFrame,
    options: Mapping[str, str] = SCRATCH_OPTIONS,
    partition_by: str | None = None,
    **aggregates: Column,
) -> tuple[DataFrame, dict]:
    """Like ``stage``, but also return aggregates observed during the write, without an extra Spark job."""
    observation = Observation()
    observed_df = df.observe(
        observation, *(expr.alias(name) for name, expr in aggregates.items())
    )
    return stage(observed_df, options, partition_by), observation.get
