"""Streaming jobs that mirror logs or deduplicate producer retries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import min_by, struct

from timebraid.model import (
    ENVELOPE_SCHEMA,
    ENVELOPE_COLUMNS,
    INPUT_FORMATS,
    LOG_ARRIVAL_ORDER,
    ORDER_FORMAT,
    ORDERS_TOPIC,
    POSITION_COLUMNS,
)
from timebraid.operators.decoding import decode
from timebraid.session import run_concurrently
from timebraid.sources.dataset import Dataset
from timebraid.sources.logs import fingerprint, union
from timebraid.sources.scratch import create_scratch_folder, stage
from timebraid.sources.topics import FolderTopics
from timebraid.streaming.job import (
    Deployment,
    OrderedRecordJob,
    StreamingJob,
    batch_part_name,
)
from timebraid.streaming.keyed_state import KeyedState
from timebraid.streaming.replay import Replay


class MirrorJob(StreamingJob):
    """Appends every record of a streaming log, unchanged, to the deployment's topic of the same name."""

    inputs = ()

    def __init__(self, deployment: Deployment, topic: str, source: DataFrame):
        super().__init__(deployment, f"mirror-{topic}")
        self.source = source
        self.output = deployment.topics.open(topic)

    def stream(self) -> DataFrame:
        return self.source

    def handle(self, batch_df: DataFrame, batch_id: int) -> None:
        self.output.append(batch_df, batch_part_name(batch_id))


class CleanOrdersJob(OrderedRecordJob):
    """Deduplicates valid orders by key, value and record time, keeping the first to arrive.

    ``dropDuplicates`` would keep an arbitrary duplicate within a micro-batch, and send a retry storm
    to a single task. An aggregation avoids both. A retry may arrive at any time, so the state keeps a
    fingerprint and a log position for every order, with no TTL.
    """

    inputs = (ORDERS_TOPIC,)
    columns = ENVELOPE_COLUMNS

    def __init__(self, deployment: Deployment, name: str = "clean-orders"):
        super().__init__(deployment, name)
        self.output = self.open_output(ENVELOPE_SCHEMA)
        state_schema = "fingerprint binary, log_partition bigint, log_offset bigint"
        self.state = KeyedState(self.home / "passed", state_schema, key="fingerprint")

    def process(self, records_df: DataFrame, batch_id: int) -> None:
        first_arrival = min_by(struct(*ENVELOPE_COLUMNS), struct(*LOG_ARRIVAL_ORDER))
        deduplicated_df = stage(
            records_df.groupBy(fingerprint())
            .agg(first_arrival.alias("first"))
            .select("fingerprint", "first.*")
        )
        new_orders_df = deduplicated_df.join(
            self.state.get(deduplicated_df, batch_id), "fingerprint", "left_anti"
        )
        run_concurrently(
            self.spark,
            lambda: self.output.append(new_orders_df, batch_part_name(batch_id)),
            lambda: self.state.put(new_orders_df, batch_id),
        )


def topic_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mirror both logs into file-backed topics as streams, and read the copies back."""
    dataset = Dataset(spark, data_dir)
    scratch_folder = create_scratch_folder(spark, "mirror")
    deployment = Deployment(
        FolderTopics(scratch_folder / "topics"), scratch_folder / "state"
    )
    jobs = [
        MirrorJob(deployment, topic, dataset.log_stream(topic))
        for topic in INPUT_FORMATS
    ]
    run_concurrently(spark, *(job.catch_up for job in jobs))
    return union(job.output.read() for job in jobs)


def stream_drop_resent_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the order log into a deduplicated log, so that retries do not multiply join results."""
    replay = Replay(Dataset(spark, data_dir).logs(ORDERS_TOPIC))
    job = CleanOrdersJob(replay.deployment)
    replay.run(job)
    return decode(job.output.read(), ORDER_FORMAT).select(
        *POSITION_COLUMNS, "record_ts", "order_id", "customer_id"
    )
