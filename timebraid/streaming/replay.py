"""Replay retained logs through streaming jobs in batches to simulate live input."""

from collections.abc import Collection, Iterator, Sequence
from datetime import datetime, timedelta

from pyspark.sql.functions import col, lit, unix_micros

from timebraid.functions.clock import floor_to, to_micros
from timebraid.sources.folder import Folder
from timebraid.sources.logs import Logs, repartition_for_decoding, union
from timebraid.sources.scratch import SCRATCH_OPTIONS, create_scratch_folder
from timebraid.sources.topics import FolderTopics
from timebraid.streaming.job import Deployment, StreamingJob


class Replay:
    """A temporary deployment whose input topics are fed from retained logs, ordered by the ``clock`` column.

    Retained log files are unordered, so the records are first partitioned into time ranges (deliveries).
    The boundaries are ``cuts`` if given, otherwise the multiples of ``every`` since the epoch, and are
    independent of the data volume and the cluster. Jobs stop after each delivery and resume from their
    checkpoints for the next.
    """

    def __init__(
        self,
        logs: Logs,
        clock: str = "arrival_ts",
        cuts: Sequence[datetime] = (),
        every: timedelta = timedelta(weeks=1),
    ):
        records_df = union(
            repartition_for_decoding(df).withColumn("to", lit(topic))
            for topic, df in logs.by_topic.items()
        )
        base_dir = create_scratch_folder(records_df.sparkSession, "replay")
        parallelism = base_dir.spark.sparkContext.defaultParallelism
        self._topics = base_dir / "topics"
        self._waiting = base_dir / "waiting"
        self.deployment = Deployment(
            FolderTopics(self._topics), base_dir / "state", state_partitions=parallelism
        )

        if cuts:
            delivery_key = sum(
                (col(clock) >= boundary).cast("int") for boundary in cuts
            )
        else:
            delivery_key = floor_to(unix_micros(clock), to_micros(every))
        writer = records_df.withColumn("delivery", delivery_key).write.options(
            **SCRATCH_OPTIONS
        )
        writer.partitionBy("delivery", "to").parquet(self._waiting.path)
        written_keys = sorted(
            int(name.removeprefix("delivery=")) for name in self._waiting.names()
        )
        self._deliveries = [
            self._waiting / f"delivery={key}"
            for key in (range(len(cuts) + 1) if cuts else written_keys)
        ]
        self._delivered: list[Folder] = []

    def deliver(self, interrupted: Collection[str] = ()) -> Iterator[int]:
        """Append the deliveries to the input topics in order, yielding the index after each one.

        To simulate an outage, the second delivery of each ``interrupted`` topic is delayed until the third.
        """
        schedule: dict[int, list[tuple[Folder, Folder]]] = {
            index: [] for index in range(len(self._deliveries))
        }
        for index, delivery_dir in enumerate(self._deliveries):
            for name in delivery_dir.names():
                topic = name.removeprefix("to=")
                delay = 1 if index == 1 and topic in interrupted else 0
                target_dir = self._topics / topic / f"delivery-{index:06d}"
                schedule.setdefault(index + delay, []).append(
                    (delivery_dir / name, target_dir)
                )
        for index, moves in sorted(schedule.items()):
            for source_dir, target_dir in moves:
                source_dir.move_to(target_dir)
                self._delivered.append(target_dir)
            yield index

    def run(
        self,
        job: StreamingJob,
        *downstream: StreamingJob,
        interrupted: Collection[str] = (),
    ) -> None:
        """Run a job and its downstream jobs over all input, then delete the delivered files."""
        with job.state_open():
            for _ in self.deliver(interrupted):
                for current_job in (job, *downstream):
                    current_job.catch_up()
            job.finish()
        for downstream_job in downstream:
            downstream_job.catch_up()
        for part in self._delivered:
            part.remove()
