"""Base class for streaming joins between orders and customer records."""

from pyspark.sql import DataFrame

from timebraid.joins import RESULT_SCHEMA, JoinSpec
from timebraid.sources.scratch import stage
from timebraid.sources.tables import AppendTable
from timebraid.streaming.job import Deployment, OrderedRecordJob, batch_part_name


class JoinJob(OrderedRecordJob):
    """A job that reads both input topics and appends the join results to its output topic.

    With ``in_time_order``, pending records are processed by record time instead of arrival time.
    """

    def __init__(
        self, deployment: Deployment, join: JoinSpec, in_time_order: bool = False
    ):
        super().__init__(
            deployment, join.name, "record_ts" if in_time_order else "arrival_ts"
        )
        self.join = join
        self.output = self.open_output(RESULT_SCHEMA)
        self.trace = AppendTable(self.home / "trace", "line string")

    def emit(self, joined_df: DataFrame, batch_id: int) -> None:
        """Append a micro-batch's results, given as ``order`` and ``customer`` structs."""
        if self.deployment.trace:
            joined_df = stage(joined_df)
            self.trace.append(
                joined_df.select(self.join.trace_line().alias("line")),
                batch_part_name(batch_id),
            )
        self.output.append(
            self.join.messages(joined_df, batch_id), batch_part_name(batch_id)
        )

    def results(self, *passthrough_cols: str) -> DataFrame:
        """Read the output topic and return its decoded messages along with ``passthrough_cols``."""
        return self.join.decode(self.output.read(), *passthrough_cols)
