"""A windowed left join that uses Spark's native watermarks and keeps progressing while one input is idle."""

import json
import uuid
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, lit, struct, unix_micros, when

from timebraid.joins import RESULT_SCHEMA, JoinSpec
from timebraid.model import (
    CUSTOMERS_TOPIC,
    JOIN_WINDOW,
    NO_GRACE,
    ORDERS_TOPIC,
    POSITION_COLUMNS,
)
from timebraid.operators.decoding import decode, valid
from timebraid.operators.side import Side
from timebraid.operators.slicing import find_hot_key_hashes
from timebraid.operators.window_join import read_buffered_left_records, window_join
from timebraid.session import configured, run_concurrently
from timebraid.sources.dataset import Dataset
from timebraid.sources.logs import PAYLOAD_COLUMNS, RECORD_SCHEMA, prune_columns, union
from timebraid.sources.tables import AppendTable
from timebraid.streaming.job import Deployment, StreamingJob, batch_part_name
from timebraid.streaming.replay import Replay

WATERMARKED_LEFT_JOIN = JoinSpec(
    "customer-orders-watermarked-left", windowed=True, how="left"
)
DEFAULT_SALTS = 8

_RETAINED_COLUMNS = ("customer_id", "record_ts", *POSITION_COLUMNS)
_HASHES_FILE = "hashes.json"


class WatermarkJoinJob(StreamingJob):
    """Joins the inputs in Spark's state store, and emits an unmatched order once the watermark passes its window.

    By default the watermark follows the slower input, so an idle customer topic blocks every unmatched
    order. With ``release_when_idle`` it follows the faster one. The trade-off is that delayed records
    from the idle input arrive too late for the join. They are written to the ``late`` table.

    ``salts`` distributes each customer's orders over that many tasks, each of which stores a copy of the
    customer's records. Given ``retained_orders``, a batch order log, only the hot keys in that log
    are salted. Both are fixed when the job first starts, and neither affects the results.
    """

    uses_state_store = True

    def __init__(
        self,
        deployment: Deployment,
        within: timedelta = JOIN_WINDOW,
        grace: timedelta = NO_GRACE,
        release_when_idle: bool = True,
        salts: int = DEFAULT_SALTS,
        retained_orders: DataFrame | None = None,
    ):
        super().__init__(deployment, WATERMARKED_LEFT_JOIN.name)
        self.within = within
        self.grace = grace
        self.release_when_idle = release_when_idle
        self.salts = salts
        self.retained_orders = retained_orders
        self.output = self.open_output(RESULT_SCHEMA)
        self.late = AppendTable(self.home / "late", f"{RECORD_SCHEMA}, batch_id bigint")

    def settings(self) -> dict[str, str]:
        policy = "max" if self.release_when_idle else "min"
        return super().settings() | {
            "spark.sql.streaming.multipleWatermarkPolicy": policy,
            # Nearly every record is evicted one micro-batch later; changelog recovery would replay both put and delete.
            "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "false",
        }

    def stream(self) -> DataFrame:
        def build_side(topic: str, name: str, *payload_columns: str) -> Side:
            return Side(
                valid(self.decoded_inputs(topic)).select(
                    *_RETAINED_COLUMNS, *payload_columns
                ),
                name,
                "record_ts",
                POSITION_COLUMNS,
            )

        orders = build_side(
            ORDERS_TOPIC, "order", "order_id", "product_id", "amount", "payload_ts"
        )
        customers = build_side(CUSTOMERS_TOPIC, "customer", "tier")
        hot_key_hashes = self._busy_customers()
        joined_df = window_join(
            orders,
            customers,
            "customer_id",
            self.within,
            "left",
            self.grace,
            self.salts,
            hot_key_hashes,
        )
        # The join has no side output for dropped records, so union in all input records, at the cost of decoding twice.
        return union(
            [joined_df, prune_columns(self.decoded_inputs(), *PAYLOAD_COLUMNS)]
        )

    def handle(self, batch_df: DataFrame, batch_id: int) -> None:
        part = batch_part_name(batch_id)
        results_df = batch_df.where(isnotnull("order"))
        late_df = valid(batch_df).where(
            unix_micros("record_ts") <= self._late_limit_us(batch_id)
        )
        run_concurrently(
            self.spark,
            lambda: self.quarantine.append_if_any(
                batch_df.where(isnotnull("reason")), part
            ),
            lambda: self.late.append_if_any(
                late_df.withColumn("batch_id", lit(batch_id).cast("bigint")), part
            ),
            lambda: self.output.append(
                WATERMARKED_LEFT_JOIN.messages(results_df, batch_id), part
            ),
        )

    def release(self) -> None:
        batch_id = self.next_batch_id
        if batch_id == 0:
            return
        with configured(self.spark, self.settings()):
            buffered_df = read_buffered_left_records(
                self.spark, self.progress.path
            ).select(struct("*").alias("order"), *POSITION_COLUMNS)
            emitted_df = (
                self.output.read()
                .select("order_partition", "order_offset")
                .toDF(*POSITION_COLUMNS)
            )
            null_customer = lit(None).cast(self._stream.schema["customer"].dataType)
            unmatched_df = buffered_df.join(
                emitted_df, list(POSITION_COLUMNS), "left_anti"
            ).withColumn("customer", null_customer)
            self.output.append(
                WATERMARKED_LEFT_JOIN.messages(unmatched_df, batch_id),
                batch_part_name(batch_id),
            )

    def _busy_customers(self) -> list[int] | None:
        """Return the hashes of the hot keys to salt, or None to salt all keys.

        The hashes are persisted because the state layout depends on them.
        """
        hashes_folder = self.home / "busy-customers"
        if (
            self.retained_orders is not None
            and not hashes_folder.exists()
            and not self.progress.exists()
        ):
            orders_df = valid(
                decode(self.retained_orders, self.deployment.formats[ORDERS_TOPIC])
            )
            staging_folder = self.home / "_writing" / uuid.uuid4().hex
            (staging_folder / _HASHES_FILE).write_bytes(
                json.dumps(
                    find_hot_key_hashes(orders_df, ["customer_id"], POSITION_COLUMNS)
                ).encode()
            )
            staging_folder.move_to(hashes_folder)
        return (
            json.loads((hashes_folder / _HASHES_FILE).read_text())
            if hashes_folder.exists()
            else None
        )

    def _late_limit_us(self, batch_id: int) -> int:
        """Read the previous micro-batch's watermark from the checkpoint, in microseconds.

        Spark drops records at or before this time as late.
        """
        if batch_id == 0:
            return 0
        _version, metadata, *_ = (
            (self.progress / "offsets" / str(batch_id - 1)).read_text().splitlines()
        )
        return 1_000 * json.loads(metadata)["batchWatermarkMs"]


def stream_idle_input_release(
    spark: SparkSession,
    data_dir: str,
    every: timedelta = timedelta(days=4),
    release_when_idle: bool = True,
) -> DataFrame:
    """Stream both logs through the left join that does not wait for an idle input.

    The logs are replayed in arrival-time intervals of length ``every``, and the customer topic is idle
    during the second. The result contains every valid order, with the micro-batch that wrote it and its
    ``outcome``: one ``matched`` row per matching customer record, or a single ``unmatched`` or ``late`` row.
    """
    logs = Dataset(spark, data_dir).logs()
    replay = Replay(logs, every=every)
    job = WatermarkJoinJob(
        replay.deployment,
        release_when_idle=release_when_idle,
        retained_orders=logs.by_topic[ORDERS_TOPIC],
    )
    replay.run(job, interrupted=[CUSTOMERS_TOPIC])

    metadata_columns = (
        "order_partition",
        "order_offset",
        "customer_partition",
        "customer_offset",
        "batch_id",
    )
    outcome = (
        when(isnotnull("customer_offset"), "matched")
        .otherwise("unmatched")
        .alias("outcome")
    )
    emitted_df = WATERMARKED_LEFT_JOIN.decode(
        job.output.read(), *metadata_columns
    ).select("*", outcome)
    late_df = (
        job.late.read()
        .where("is_order")
        .withColumnsRenamed(dict(zip(POSITION_COLUMNS, metadata_columns)))
    )
    orders_df = union([emitted_df, late_df.withColumn("outcome", lit("late"))])
    return orders_df.select(
        *metadata_columns, "order_id", "customer_id", "customer_tier", "outcome"
    )
