"""Apply NumPy and Arrow functions to a column in size-bounded batches."""

import io
import uuid
import zipfile
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import StructType

from timebraid.llm.columns import with_struct_fields
from timebraid.sources.scratch import get_shared_folder

SLICE_BYTES = 1 << 20

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_PACKAGE = Path(__file__).resolve().parents[1]
_contexts_with_package: WeakSet[SparkContext] = WeakSet()


def with_computed_columns(
    df: DataFrame, input_col: Column, func: Callable[[pa.Array], Sequence], schema: str
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``func`` to slices of ``input_col`` in an Arrow UDF.

    ``func`` must return one array per field, in schema order. Only ``input_col`` is sent to the
    Python workers. Existing columns with the same names are replaced.
    """
    prepare_workers(df.sparkSession)
    output_schema = StructType.fromDDL(schema)
    field_names = output_schema.names

    @arrow_udf(output_schema)
    def compute_columns(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for batch_slice in slice_by_bytes(batch):
                yield pa.StructArray.from_arrays(
                    list(func(batch[batch_slice])), field_names
                )
                # Arrow's allocator would otherwise retain its peak memory, even in an idle worker.
                pa.default_memory_pool().release_unused()

    return with_struct_fields(df, compute_columns(input_col), field_names)


def slice_by_bytes(values: pa.Array) -> list[slice]:
    """Return slices of a string, binary or id-list array, each exceeding ``SLICE_BYTES`` by at most one value."""
    if pa.types.is_list(values.type):
        sizes = 4 * pc.list_value_length(values).fill_null(0).to_numpy()
    else:
        sizes = pc.binary_length(values).fill_null(0).to_numpy()
    slice_ids = sizes_to_offsets(sizes)[:-1] // SLICE_BYTES
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    return [slice(start, end) for start, end in pairwise([*starts, len(values)])]


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the end offset of the last segment."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each segment of ``values``, or 0 for an empty segment."""
    sums = np.zeros(len(offsets) - 1)
    non_empty = np.diff(offsets) > 0
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=np.float64)
    return sums


def prepare_workers(spark: SparkSession) -> None:
    """Configure the session to run this package in Python workers.

    Spark holds several off-heap copies of each Arrow batch (10,000 texts by default) while sending
    it to a worker, so set a low per-batch byte limit unless the session already has one.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, str(4 * SLICE_BYTES))
    _ship_package(spark)


def _ship_package(spark: SparkSession) -> None:
    """Distribute this package to current and future executors, once per application."""
    sc = spark.sparkContext
    # A package imported from an archive was submitted with the job, so the executors already have it.
    if sc in _contexts_with_package or not _PACKAGE.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for source in _PACKAGE.rglob("*.py"):
            archive.writestr(
                source.relative_to(_PACKAGE.parent).as_posix(), source.read_bytes()
            )
    target = get_shared_folder(spark) / f"timebraid-{uuid.uuid4().hex}.zip"
    target.write_bytes(zip_buffer.getvalue())
    target.file_system.deleteOnExit(target.hadoop_path)
    sc.addPyFile(target.path)
    _contexts_with_package.add(sc)
