"""Read the shop's tables with explicit schemas from a folder of ``NAME.parquet`` entries."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull

from timebraid.model import CUSTOMERS_TOPIC, ENVELOPE_SCHEMA, ORDERS_TOPIC
from timebraid.operators.side import Side
from timebraid.sources.folder import Folder
from timebraid.sources.logs import Logs

COMMIT_SCHEMA = (
    "commit_id bigint, job_name string, topic string, log_partition bigint, next_offset bigint, "
    "commit_ts timestamp"
)
SCHEMAS = {
    "order_log": ENVELOPE_SCHEMA,
    "customer_log": ENVELOPE_SCHEMA,
    "order_outbox": (
        "order_seq bigint, customer_id string, product_id string, amount double, "
        "created_ts timestamp"
    ),
    "tier_outbox": "change_seq bigint, customer_id string, tier string, changed_ts timestamp",
    "customer_roster": "customer_id string, tier string, updated_ts timestamp",
    "offset_commits": COMMIT_SCHEMA,
    "events": "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string",
}
_LOG_TABLES = {ORDERS_TOPIC: "order_log", CUSTOMERS_TOPIC: "customer_log"}


@dataclass(frozen=True)
class Dataset:
    """Provides access to the retained logs, producer outboxes and related tables."""

    spark: SparkSession
    path: str

    def table(self, name: str) -> DataFrame:
        """Read a raw table with its declared schema."""
        return (Folder(self.spark, self.path) / f"{name}.parquet").read(SCHEMAS[name])

    def logs(self, *topics: str) -> Logs:
        """Read the retained logs of the given input topics, defaulting to both topics."""
        return Logs(
            {topic: self.table(_LOG_TABLES[topic]) for topic in topics or _LOG_TABLES}
        )

    def log_stream(self, topic: str) -> DataFrame:
        """Read a topic's retained log as a stream, in file order."""
        # Use a glob pattern so the path can match either a single file or a folder.
        pattern = Folder(self.spark, self.path) / f"{{{_LOG_TABLES[topic]}.parquet}}"
        return self.spark.readStream.schema(ENVELOPE_SCHEMA).parquet(pattern.path)

    def orders(self, *payload_columns: str) -> Side:
        """Return deduplicated outbox orders with their sequence number, customer, timestamp and ``payload_columns``.

        Request only the columns you need: deduplication uses every selected column, so none can be pruned.
        """
        rows = self.table("order_outbox").select(
            "order_seq", "customer_id", *payload_columns, "created_ts"
        )
        return Side(rows.distinct(), "order", "created_ts", ["order_seq"])

    def tier_changes(self) -> Side:
        """Return deduplicated outbox tier changes, excluding those with a null tier."""
        rows = self.table("tier_outbox").where(isnotnull("tier"))
        return Side(rows.distinct(), "change", "changed_ts", ["change_seq"])
