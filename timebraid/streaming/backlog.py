"""Split an input backlog into steps with a bounded number of records.

Spark can limit a micro-batch by files or offsets, but only per topic, so one topic would run
ahead of the other. Steps are built from both topics together, in the job's processing order.
"""

import json
import uuid
from itertools import accumulate, pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    call_function,
    col,
    format_string,
    from_json,
    get,
    lit,
    row_number,
)
from pyspark.sql.streaming import StreamingQuery

from timebraid.model import ENVELOPE_SCHEMA, ENVELOPE_COLUMNS, LOG_ARRIVAL_ORDER
from timebraid.operators.slicing import SLICE_COLUMN, slice_hot_keys
from timebraid.sources.folder import Folder
from timebraid.sources.scratch import COMPRESSED_OPTIONS
from timebraid.streaming.inbox import Inbox, drain

STEP_RECORDS = 10_000_000

_STEP_NAME_FORMAT = "%012d"
_UNDECIDED = "undecided"


class Backlog:
    """A job's pending steps, and the ``inbox`` it reads them from."""

    # Maximum number of steps a task writes concurrently before it falls back to sorting its records by step.
    SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "16"}

    def __init__(self, folder: Folder, step_records: int, clock: str):
        if step_records < 1:
            raise ValueError("a step needs at least one record")
        self.folder = folder
        self.step_records = step_records
        self.order = list(dict.fromkeys([clock, "is_order", *LOG_ARRIVAL_ORDER]))
        self.inbox = Inbox(folder / "inbox", ENVELOPE_SCHEMA)
        self._emptied: Folder | None = None

    def work_off(
        self, records_df: DataFrame, batch_id: int, query: StreamingQuery
    ) -> None:
        """Feed an input batch of undecoded records, which must include ``is_order``, to the query in steps.

        Each step is committed before the next is submitted. A batch that is replayed after a restart
        is not split again: processing resumes with its remaining steps.
        """
        steps_folder = self.folder / "steps" / f"{batch_id:012d}"
        is_owned = not steps_folder.exists()
        if is_owned:
            self._cut(records_df, is_first=batch_id == 0).move_to(steps_folder)
            if self._emptied:
                self._emptied.remove()
            self._emptied = steps_folder
        drain(query)
        for name in steps_folder.names():
            self.inbox.hand_over(steps_folder / name, query, is_owned)

    def _cut(self, records_df: DataFrame, is_first: bool = False) -> Folder:
        """Write a batch partitioned by step in one pass. Only ``undecided`` records are reread, sorted and numbered."""
        staging_folder = self.folder / "_writing" / uuid.uuid4().hex
        assigned_df = self._with_step(records_df, is_first).select(
            *ENVELOPE_COLUMNS, "is_order", "_first", "step"
        )
        _append_to_steps(assigned_df, staging_folder)
        undecided_folder = staging_folder / f"step={_UNDECIDED}"
        if undecided_folder.exists():
            record_index = (
                col("_first")
                + row_number().over(Window.partitionBy("_first").orderBy(*self.order))
                - 1
            )
            # Use the batch's own session: only it has SETTINGS applied, without which the write would sort again.
            undecided_df = Folder(records_df.sparkSession, undecided_folder.path).read(
                assigned_df.drop("step").schema
            )
            _append_to_steps(
                undecided_df.withColumn("step", self._step(record_index)),
                staging_folder,
            )
            undecided_folder.remove()
        return staging_folder

    def _with_step(self, records_df: DataFrame, is_first: bool) -> DataFrame:
        """Add each record's ``step`` name. If the job is caught up, a count confirms that the batch fits in one step.

        A larger batch is split into ordered slices that are counted separately, as is a job's first batch,
        which contains all retained records. Most slices fall within one step. Records in a slice that spans
        a step boundary are marked ``undecided``, with ``_first`` set to the index of the slice's first record.
        """
        single_step_df = records_df.withColumns(
            {"step": lit(_STEP_NAME_FORMAT % 0), "_first": lit(None).cast("bigint")}
        )
        if not is_first and records_df.count() <= self.step_records:
            return single_step_df
        sliced_df = slice_hot_keys(records_df, [], self.order).rows
        slice_sizes = dict(sliced_df.groupBy(SLICE_COLUMN).count().collect())
        if sum(slice_sizes.values()) <= self.step_records:
            return single_step_df

        step_names, start_indices = [], []
        for start, end in pairwise(
            accumulate(
                (
                    slice_sizes.get(slice_id, 0)
                    for slice_id in range(max(slice_sizes) + 1)
                ),
                initial=0,
            )
        ):
            step = start // self.step_records
            fits_in_step = end <= (step + 1) * self.step_records
            step_names.append(_STEP_NAME_FORMAT % step if fits_in_step else _UNDECIDED)
            start_indices.append(None if fits_in_step else start)
        return sliced_df.withColumns(
            {
                "step": _lookup_by_slice(step_names, "string"),
                "_first": _lookup_by_slice(start_indices, "bigint"),
            }
        )

    def _step(self, record_index: Column) -> Column:
        return format_string(
            _STEP_NAME_FORMAT,
            call_function("div", record_index, lit(self.step_records)),
        )


def _lookup_by_slice(values: list, value_type: str) -> Column:
    """Return the element of ``values`` at each record's slice index."""
    return get(
        from_json(lit(json.dumps(values)), f"array<{value_type}>"),
        col(SLICE_COLUMN).cast("int"),
    )


def _append_to_steps(records_df: DataFrame, steps_folder: Folder) -> None:
    records_df.write.mode("append").options(**COMPRESSED_OPTIONS).partitionBy(
        "step"
    ).parquet(steps_folder.path)
