"""Stream-table joins that enrich orders using a customer table maintained from the customer log."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit, when

from timebraid.functions.clock import MIN_TIMESTAMP_US
from timebraid.joins import TABLE_INNER, TABLE_LEFT, JoinSpec
from timebraid.model import INPUT_FORMATS, POSITION_COLUMNS
from timebraid.operators.latest import keep_latest
from timebraid.operators.lookup import table_join
from timebraid.operators.side import Side
from timebraid.plans.publishing import create_scratch_publisher
from timebraid.session import run_concurrently
from timebraid.sources.dataset import Dataset
from timebraid.sources.folder import Folder
from timebraid.sources.logs import build_join_sides
from timebraid.sources.scratch import create_scratch_folder
from timebraid.sources.topics import FolderTopics, Topics
from timebraid.streaming.job import Deployment
from timebraid.streaming.join_job import JoinJob
from timebraid.streaming.keyed_state import KeyedState
from timebraid.streaming.replay import Replay

CUSTOMER_RECORD_SCHEMA = (
    "customer_id string, tier string, payload_ts timestamp, record_ts timestamp, "
    "arrival_ts timestamp, log_partition bigint, log_offset bigint"
)


class TableJoinJob(JoinJob):
    """Joins each order to the latest customer record that arrived before it, regardless of age.

    The table holds one record per customer, with no TTL or deletes. Only orders trigger output: later
    tier changes never update a result, and failed lookups are never retried. The table is kept in
    Spark's state store, and each micro-batch accesses only the customers it contains.
    """

    def __init__(
        self,
        deployment: Deployment,
        join: JoinSpec = TABLE_LEFT,
        in_time_order: bool = False,
    ):
        super().__init__(deployment, join, in_time_order)
        self.state = KeyedState(self.home / "customers", CUSTOMER_RECORD_SCHEMA)

    def bootstrap(self, roster_df: DataFrame) -> None:
        """Seed the table with the roster's non-null tiers. This is a no-op once the job has been started."""
        initial_df = roster_df.where(isnotnull("tier")).withColumns(
            {
                name: col("updated_ts")
                for name in ("payload_ts", "record_ts", "arrival_ts")
            }
            | {name: lit(None).cast("bigint") for name in POSITION_COLUMNS}
        )
        if not self.progress.exists():
            self.state.start_with(initial_df)

    def process(self, records_df: DataFrame, batch_id: int) -> None:
        orders, changes = build_join_sides(records_df, self.clock)

        def enrich_orders() -> None:
            state_df = self.state.get(orders.rows, batch_id).withColumn(
                "known_since", lit(MIN_TIMESTAMP_US)
            )
            customers_df = changes.rows.withColumn(
                "known_since", changes.time_us
            ).unionByName(state_df)
            table_side = Side(
                customers_df, changes.name, "known_since", changes.sequence
            )
            self.emit(
                table_join(orders, table_side, "customer_id", self.join.how), batch_id
            )

        latest_df = keep_latest(
            changes.rows, "customer_id", [changes.time, *changes.sequence]
        )
        run_concurrently(
            self.spark, enrich_orders, lambda: self.state.put(latest_df, batch_id)
        )


def stream_table_join_inner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream both logs through the inner table join, dropping orders whose customer is not yet known."""
    return _replay_table_join(Dataset(spark, data_dir), TABLE_INNER).results("msg_key")


def stream_table_join_left(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream both logs through the default left join, enriching each order with the current tier or Unknown."""
    return _replay_table_join(Dataset(spark, data_dir), TABLE_LEFT).results("msg_key")


def stream_table_join_bootstrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap the default left join from the roster and report the source of each order's tier."""
    dataset = Dataset(spark, data_dir)
    job = _replay_table_join(dataset, TABLE_LEFT, dataset.table("customer_roster"))
    tier_source = (
        when(isnotnull("customer_offset"), "log")
        .when(isnotnull("tier_record_ts"), "roster")
        .otherwise("none")
    )
    return job.results(
        "order_partition", "order_offset", "customer_offset", "tier_record_ts"
    ).select(
        col("order_partition").alias("log_partition"),
        col("order_offset").alias("log_offset"),
        "order_id",
        "customer_id",
        "customer_tier",
        tier_source.alias("tier_source"),
    )


def stream_backlog_catchup(
    spark: SparkSession, data_dir: str, step_records: int | None = None
) -> DataFrame:
    """Process the retained logs in checkpointed steps (five by default) and report which step enriched each order."""
    dataset = Dataset(spark, data_dir)
    base_dir = create_scratch_folder(spark, "catch-up")
    limit = step_records or _step_size(dataset.logs().envelopes().count(), 5)
    job = TableJoinJob(
        _create_stepped_deployment(
            FolderTopics(base_dir / "topics"),
            base_dir,
            limit,
            source=dataset.log_stream,
        )
    )
    job.catch_up()
    return job.results("order_partition", "order_offset", "batch_id").select(
        col("order_partition").alias("log_partition"),
        col("order_offset").alias("log_offset"),
        "order_id",
        "customer_id",
        "customer_tier",
        (col("batch_id") + 1).alias("step_no"),
    )


def publish_and_enrich(
    spark: SparkSession, data_dir: str, num_steps: int = 3
) -> DataFrame:
    """Publish both outboxes, enrich the orders in steps ordered by record time, and return the output."""
    dataset = Dataset(spark, data_dir)
    publisher = create_scratch_publisher(spark)
    published_counts = run_concurrently(
        spark,
        lambda: publisher.orders(dataset.table("order_outbox"), "outbox"),
        lambda: publisher.tier_changes(dataset.table("tier_outbox"), "outbox"),
    )
    # Every published record must pass validation, including rows backdated to before the epoch.
    formats = {
        topic: replace(record_format, first_year=1)
        for topic, record_format in INPUT_FORMATS.items()
    }
    base_dir = create_scratch_folder(spark, "enrichment")
    limit = _step_size(sum(published_counts), num_steps)
    job = TableJoinJob(
        _create_stepped_deployment(publisher.topics, base_dir, limit, formats=formats),
        in_time_order=True,
    )
    job.catch_up()
    return job.results("msg_key")


def _step_size(num_records: int, num_steps: int) -> int:
    return max(1, -(-num_records // num_steps))


def _create_stepped_deployment(
    topics: Topics, base_dir: Folder, step_records: int, **options
) -> Deployment:
    parallelism = base_dir.spark.sparkContext.defaultParallelism
    return Deployment(
        topics,
        base_dir / "state",
        state_partitions=parallelism,
        step_records=step_records,
        **options
    )


def _replay_table_join(
    dataset: Dataset, join: JoinSpec, roster_df: DataFrame | None = None
) -> TableJoinJob:
    replay = Replay(dataset.logs())
    job = TableJoinJob(replay.deployment, join)
    if roster_df is not None:
        job.bootstrap(roster_df)
    replay.run(job)
    return job
