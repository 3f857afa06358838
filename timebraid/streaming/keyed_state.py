"""Point lookups in Spark's state store, for jobs that process micro-batches with batch operators."""

import uuid
from collections.abc import Mapping
from zlib import crc32

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, max_by, struct
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from timebraid.session import configured
from timebraid.sources.folder import Folder
from timebraid.sources.scratch import SCRATCH_OPTIONS, create_scratch_folder, stage
from timebraid.sources.tables import AppendTable, create_empty_df
from timebraid.streaming.inbox import Inbox


class KeyedState:
    """State with one row per key, where each micro-batch reads and writes only its own keys.

    The state is backed by a streaming aggregation that runs alongside the job and keeps the latest
    row per key. In update mode it emits only the keys in a request, and partial aggregation reduces
    hot keys within each task before the shuffle.

    A micro-batch's writes are applied to the store only with the next micro-batch's request, so a
    batch that is retried after a failure reads the same rows as on its first attempt.
    """

    def __init__(self, folder: Folder, schema: str, key: str = "customer_id"):
        self.folder, self.key = folder, key
        self.schema = StructType.fromDDL(schema)
        self.query: StreamingQuery | None = None
        self._pending = AppendTable(folder / "pending", self.schema)
        self._requests = Inbox(
            folder / "requests", f"{schema}, put_for bigint, asked_by bigint"
        )
        self._own_puts: set[int] = set()
        self._answers: Folder | None = None

    def open(self, settings: Mapping[str, str]) -> None:
        """Start the aggregation query with the given session settings."""
        value_struct = struct(*(name for name in self.schema.names if name != self.key))
        requests_by_key = self._requests.stream().groupBy(self.key)
        writer = (
            requests_by_key.agg(
                max_by(value_struct, "put_for").alias("row"),
                F.max("asked_by").alias("asked_by"),
            )
            .writeStream.queryName(
                f"keyed-state@{crc32(self.folder.path.encode()):08x}"
            )
            .outputMode("update")
            .option("checkpointLocation", (self.folder / "store").path)
            .foreachBatch(self._answer)
        )
        with configured(self.folder.spark, {**settings, **Inbox.SETTINGS}):
            self.query = writer.start()

    def close(self) -> None:
        """Stop the aggregation query."""
        self.query.stop()
        self.query = None
        self._requests.sweep()

    def get(self, keys_df: DataFrame, batch_id: int) -> DataFrame:
        """Look up the state for the keys in ``keys_df`` as of the start of the micro-batch."""
        if batch_id == 0 and not self._pending.has(_state_part_name(0)):
            return create_empty_df(self.folder.spark, self.schema)
        self._answers = response_dir = create_scratch_folder(self.folder.spark, "state")
        try:
            self._request(
                keys_df.select(
                    self.key, lit(batch_id).cast("bigint").alias("asked_by")
                ),
                batch_id,
            )
        finally:
            self._answers = None
        response_table = AppendTable(
            response_dir, f"{self.schema.toDDL()}, asked_by bigint"
        )
        state_df = (
            response_table.read().where(col("asked_by") == batch_id).drop("asked_by")
        )
        # A request left over from an interrupted attempt is also processed, producing duplicate rows.
        return (
            state_df
            if len(response_table.parts()) == 1
            else state_df.dropDuplicates([self.key])
        )

    def everything(self, batch_id: int) -> DataFrame:
        """Scan the state store and return all rows as of the start of the micro-batch."""
        self._request(create_empty_df(self.folder.spark, self.schema), batch_id)
        state_df = self.folder.spark.read.format("statestore").load(
            (self.folder / "store").path
        )
        # The first field of the aggregation buffer is the row selected by max_by.
        row_col = col("value")[state_df.schema["value"].dataType.names[0]].alias("row")
        return stage(
            state_df.select(f"key.{self.key}", row_col)
            .where(isnotnull("row"))
            .select(self.key, "row.*")
        )

    def put(self, updates_df: DataFrame, batch_id: int) -> None:
        """Upsert rows as of the end of the micro-batch, which must also call ``get``. Repeated calls are ignored."""
        if self._pending.append(updates_df, _state_part_name(batch_id + 1)):
            self._own_puts.add(batch_id + 1)

    def start_with(self, initial_df: DataFrame) -> None:
        """Set the initial state for the first micro-batch."""
        self._pending.append(initial_df, _state_part_name(0))

    def flush(self, next_batch_id: int) -> None:
        """Apply the last committed micro-batch's writes to the store, so a stopped job leaves none pending."""
        if next_batch_id in self._own_puts:
            self._request(
                create_empty_df(self.folder.spark, self.schema), next_batch_id
            )

    def _request(self, request_df: DataFrame, batch_id: int) -> None:
        pending_part = self._pending.part(_state_part_name(batch_id))
        if pending_part.exists():
            updates_df = pending_part.read(self.schema).withColumn(
                "put_for", lit(batch_id).cast("bigint")
            )
            request_df = request_df.unionByName(updates_df, allowMissingColumns=True)
        request_dir = self.folder / "_writing" / uuid.uuid4().hex
        request_df.write.options(**SCRATCH_OPTIONS).parquet(request_dir.path)
        self._requests.hand_over(request_dir, self.query)
        if batch_id in self._own_puts:
            self._own_puts.remove(batch_id)
            pending_part.remove()

    def _answer(self, updates_df: DataFrame, state_batch_id: int) -> None:
        self._requests.sweep()
        writer = (
            updates_df.where(isnotnull("row"))
            .select(self.key, "row.*", "asked_by")
            .write
        )
        if response_dir := self._answers:
            writer.options(**SCRATCH_OPTIONS).parquet(
                (response_dir / f"{state_batch_id:012d}").path
            )
        else:
            # The state store is only updated when the batch is evaluated, so force a no-op write.
            writer.format("noop").mode("overwrite").save()


def _state_part_name(batch_id: int) -> str:
    return f"for-batch-{batch_id:012d}"
