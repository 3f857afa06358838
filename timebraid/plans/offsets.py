"""Analyze and resume from the consumer offsets committed by deployed join jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    current_timestamp,
    greatest,
    inline,
    isnull,
    lit,
    posexplode,
    sort_array,
    struct,
    timestamp_micros,
    unix_micros,
)

from timebraid.functions.clock import MIN_TIMESTAMP_US
from timebraid.joins import RESULT_SCHEMA, TABLE_LEFT, JoinSpec, output_topic
from timebraid.model import ORDERS_TOPIC, PARTITION_COLUMNS
from timebraid.operators.latest import keep_latest
from timebraid.operators.lookup import count_between, look_up, table_join
from timebraid.operators.side import Side
from timebraid.operators.sizing import broadcast_if_small
from timebraid.operators.timeline import Timeline, closest, count_of, min_of
from timebraid.sources.dataset import COMMIT_SCHEMA, Dataset
from timebraid.sources.logs import PAYLOAD_COLUMNS, Logs, build_join_sides
from timebraid.sources.scratch import create_scratch_folder, scratch_scope, stage
from timebraid.sources.tables import AppendTable
from timebraid.sources.topics import FolderTopics, Topics

_CONSUMER_KEY_COLUMNS = ("job_name", *PARTITION_COLUMNS)
_COMMIT_ORDER = ("commit_ts", "commit_id")


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the pending record count and oldest pending arrival time for each job and input partition."""
    dataset = Dataset(spark, data_dir)
    records = dataset.logs().envelopes()
    commits = dataset.table("offset_commits")
    # The partition count depends on configuration, not data volume, so the collected list stays small.
    partitions = (
        records.select(*PARTITION_COLUMNS)
        .distinct()
        .agg(collect_list(struct(*PARTITION_COLUMNS)))
        .scalar()
    )
    job_partitions = (
        commits.select("job_name")
        .distinct()
        .withColumn("all", partitions)
        .select("job_name", inline("all"))
    )
    positions = job_partitions.join(
        get_latest_commits(commits), list(_CONSUMER_KEY_COLUMNS), "left"
    ).withColumn(
        "read_through", coalesce(col("next_offset") - 1, lit(MIN_TIMESTAMP_US))
    )
    lag = look_up(
        Side(stage(positions), "position", "read_through"),
        Side(records, "record", "log_offset"),
        PARTITION_COLUMNS,
        pending_records=count_of().after(),
        oldest_pending_ts=min_of("arrival_ts").after(),
    )
    return lag.drop("read_through").fillna(0, "pending_records")


def commit_rewinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find commits that rewound a job's offset, and count the replayed records."""
    dataset = Dataset(spark, data_dir)
    commits = Timeline.of(
        dataset.table("offset_commits"), _CONSUMER_KEY_COLUMNS, _COMMIT_ORDER
    ).with_running(previous_offset=closest("next_offset").before())
    rewinds = commits.rows.where(col("next_offset") < col("previous_offset"))
    return count_between(
        stage(
            rewinds.select(
                "commit_id",
                *_CONSUMER_KEY_COLUMNS,
                "commit_ts",
                "previous_offset",
                "next_offset",
            )
        ),
        first=col("next_offset"),
        last=col("previous_offset") - 1,
        right=Side(dataset.logs().envelopes(), "record", "log_offset"),
        on=PARTITION_COLUMNS,
        name="replayed_records",
    )


def resume_from_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume the stopped default enrichment job from its committed offsets, emitting only unprocessed orders."""
    dataset = Dataset(spark, data_dir)
    base_dir = create_scratch_folder(spark, "takeover")
    topics = FolderTopics(base_dir / "topics")
    take_over(
        TABLE_LEFT,
        dataset.logs(),
        dataset.table("offset_commits"),
        topics,
        AppendTable(base_dir / "commits", COMMIT_SCHEMA),
    )
    output = topics.open(output_topic(TABLE_LEFT.name), RESULT_SCHEMA).read()
    return TABLE_LEFT.decode(output, "order_partition", "order_offset").select(
        col("order_partition").alias("log_partition"),
        col("order_offset").alias("log_offset"),
        "order_id",
        "customer_id",
        "customer_tier",
    )


def get_latest_commits(commits: DataFrame) -> DataFrame:
    """Return each job's latest ``next_offset`` per partition, even if that commit was a rewind."""
    return keep_latest(commits, _CONSUMER_KEY_COLUMNS, _COMMIT_ORDER).select(
        *_CONSUMER_KEY_COLUMNS, "next_offset"
    )


def take_over(
    join: JoinSpec,
    logs: Logs,
    prior_commits: DataFrame,
    topics: Topics,
    commit_table: AppendTable,
) -> None:
    """Append a stopped table join's pending results, then commit the log end offsets to ``commit_table``.

    The customer table is rebuilt from its full log, so each order gets the same tier as in an
    uninterrupted run. Commits in ``commit_table`` are combined with ``prior_commits``, so a second
    call emits only results for records logged since the first.
    """
    if join.windowed:
        raise ValueError("only a table join can be rebuilt from committed offsets")
    commits = prior_commits.unionByName(commit_table.read())
    last_commit_id, last_commit_us = commits.agg(
        F.max("commit_id"), F.max(unix_micros("commit_ts"))
    ).first()
    first_commit_id = (last_commit_id or 0) + 1
    part_name = f"takeover-{first_commit_id}"

    with scratch_scope():
        pending_orders = stage(
            _get_unread_records(
                logs.by_topic[ORDERS_TOPIC], commits.where(col("job_name") == join.name)
            )
        )
        records = Logs(
            {**logs.by_topic, ORDERS_TOPIC: pending_orders}, logs.formats
        ).records(*PAYLOAD_COLUMNS)
        results = table_join(
            *build_join_sides(records, "arrival_ts"), "customer_id", join.how
        )
        topics.open(output_topic(join.name), RESULT_SCHEMA).append(
            join.messages(results), part_name
        )
    commit_table.append(
        _build_end_offset_commits(
            logs, join.name, first_commit_id, not_before_us=last_commit_us or 0
        ),
        part_name,
    )


def _get_unread_records(log: DataFrame, commits: DataFrame) -> DataFrame:
    """Return records at or after one job's latest committed offsets; uncommitted partitions are returned in full."""
    start_offsets = broadcast_if_small(get_latest_commits(commits).drop("job_name"))
    joined = log.join(start_offsets, list(PARTITION_COLUMNS), "left")
    return joined.where(
        isnull("next_offset") | (col("log_offset") >= col("next_offset"))
    ).select(*log.columns)


def _build_end_offset_commits(
    logs: Logs, job_name: str, first_commit_id: int, not_before_us: int
) -> DataFrame:
    """Build a commit at each partition's end offset, with a timestamp and ID that supersede existing commits."""
    end_offsets = (
        logs.envelopes()
        .groupBy(*PARTITION_COLUMNS)
        .agg((F.max("log_offset") + 1).alias("next_offset"))
    )
    sorted_offsets = end_offsets.agg(
        sort_array(collect_list(struct(*end_offsets.columns))).alias("ends")
    )
    return sorted_offsets.select(posexplode("ends").alias("index", "end")).select(
        (col("index").cast("bigint") + first_commit_id).alias("commit_id"),
        lit(job_name).alias("job_name"),
        "end.*",
        greatest(current_timestamp(), timestamp_micros(lit(not_before_us))).alias(
            "commit_ts"
        ),
    )
