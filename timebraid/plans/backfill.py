"""Rebuild the join outputs in batch from the retained input logs."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, countDistinct, lit, struct

from timebraid.functions.shop import revenue, tier_or_unknown
from timebraid.joins import (
    DEFAULT_JOIN,
    JOINS,
    REQUIRED_SIDES,
    RESULT_SCHEMA,
    WINDOW_LEFT,
    WINDOW_OUTER,
    JoinSpec,
    output_topic,
)
from timebraid.model import JOIN_WINDOW, LOG_ARRIVAL_ORDER
from timebraid.operators.latest import keep_latest
from timebraid.operators.lookup import table_join, window_aggregate
from timebraid.operators.timeline import count_of, max_of
from timebraid.operators.window_join import window_join
from timebraid.session import configured, run_concurrently
from timebraid.sources.dataset import Dataset
from timebraid.sources.folder import Folder
from timebraid.sources.logs import (
    PAYLOAD_COLUMNS,
    REJECT_SCHEMA,
    Logs,
    pair_position_columns,
    split_valid_and_rejected,
    build_join_sides,
    union,
)
from timebraid.sources.scratch import create_scratch_folder, scratch_scope
from timebraid.sources.tables import CONCURRENT_WRITE_SETTINGS, VersionedTable

ENRICHED_ORDERS_SCHEMA = (
    "order_id string, customer_id string, customer_tier string, product_id string, amount double, "
    "order_ts timestamp, results bigint"
)


def replay_all_joins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the output logs of all five joins, and report control totals per job and tier."""
    out = create_scratch_folder(spark, "backfill")
    backfill(Dataset(spark, data_dir).logs(), out)
    return compute_control_totals(out)


def join_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a human-readable trace line for each result of the default enrichment job."""
    records = Dataset(spark, data_dir).logs().records("order_id", "tier", "payload_ts")
    orders, customers = build_join_sides(records, "arrival_ts")
    trace_df = table_join(orders, customers, "customer_id", DEFAULT_JOIN.how).select(
        "order.log_partition",
        "order.log_offset",
        DEFAULT_JOIN.trace_line().alias("line"),
    )
    return (create_scratch_folder(spark, "trace") / "lines").write(trace_df)


def outer_join_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a human-readable trace line, including the match type, for each result of the outer join."""
    orders, customers = build_join_sides(
        Dataset(spark, data_dir).logs().records("payload_ts"), "record_ts"
    )
    trace_df = window_join(
        orders, customers, "customer_id", how=WINDOW_OUTER.how
    ).select(*pair_position_columns(), WINDOW_OUTER.trace_line().alias("line"))
    return (create_scratch_folder(spark, "trace") / "lines").write(trace_df)


def encode_customer_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the left window join and return its flat JSON messages as consumers receive them."""
    return _backfill_and_read_messages(Dataset(spark, data_dir), WINDOW_LEFT)


def encode_outer_result(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the outer window join and return its nested JSON messages as consumers receive them."""
    return _backfill_and_read_messages(Dataset(spark, data_dir), WINDOW_OUTER)


def enriched_orders_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the left window join's results into a table with one row per order id."""
    return upsert_enriched_orders(
        Dataset(spark, data_dir).logs(), create_scratch_folder(spark, "enriched-orders")
    ).read()


def backfill(logs: Logs, out: Folder, job_names: Sequence[str] = tuple(JOINS)) -> None:
    """Join the full logs by record time and overwrite the given jobs' output logs under ``out``."""
    joins = [JOINS[name] for name in dict.fromkeys(job_names)]
    join_groups = [
        [join for join in joins if join.windowed == windowed]
        for windowed in (True, False)
    ]
    decoded_df = logs.decoded()
    with scratch_scope(), configured(
        decoded_df.sparkSession, CONCURRENT_WRITE_SETTINGS
    ):
        valid_df, rejected_df, _ = split_valid_and_rejected(
            decoded_df, *PAYLOAD_COLUMNS, apart=True
        )
        run_concurrently(
            out.spark,
            partial(
                VersionedTable(out / "rejects", REJECT_SCHEMA).replace, rejected_df
            ),
            *(
                partial(_write_outputs, valid_df, group, out)
                for group in join_groups
                if group
            ),
        )


def open_backfilled_log(out: Folder, job_name: str) -> VersionedTable:
    """Open a job's backfilled output log. Reads return the output of the latest backfill."""
    return VersionedTable(out / output_topic(job_name), RESULT_SCHEMA)


def compute_control_totals(
    out: Folder, job_names: Sequence[str] = tuple(JOINS)
) -> DataFrame:
    """Compute message count, distinct key count and total order amount per job and tier from the backfilled logs."""

    def read_results(join: JoinSpec) -> DataFrame:
        decoded_df = join.decode(open_backfilled_log(out, join.name).read(), "msg_key")
        tier = tier_or_unknown("tier" if join.how == "outer" else "customer_tier")
        return decoded_df.select(
            lit(join.name).alias("job_name"), tier.alias("tier"), "msg_key", "amount"
        )

    return (
        union(read_results(JOINS[name]) for name in dict.fromkeys(job_names))
        .groupBy("job_name", "tier")
        .agg(
            count("*").alias("results"),
            countDistinct("msg_key").alias("distinct_keys"),
            revenue("amount").alias("total_amount"),
        )
    )


def upsert_enriched_orders(logs: Logs, out: Folder) -> VersionedTable:
    """Upsert the latest left window join result and the result count for each order id in ``logs``.

    The latest result pairs the last order record to arrive with the last matching customer record
    to arrive. The result and the count are computed without materializing every joined pair.
    """
    table = VersionedTable(out, ENRICHED_ORDERS_SCHEMA, key=["order_id"])
    with scratch_scope():
        orders, customers = build_join_sides(
            logs.records(*PAYLOAD_COLUMNS), "record_ts"
        )
        aggregated_df = window_aggregate(
            orders,
            customers,
            "customer_id",
            -JOIN_WINDOW,
            JOIN_WINDOW,
            matches=count_of(),
            last_match=max_of(struct(*LOG_ARRIVAL_ORDER, "tier")),
        )
        enriched_df = aggregated_df.withColumns(
            {
                "customer_tier": tier_or_unknown("last_match.tier"),
                "order_ts": col("payload_ts"),
            }
        ).drop("last_match", "payload_ts", "record_ts")
        result_count = F.sum(coalesce("matches", lit(1)))
        table.upsert(
            keep_latest(
                enriched_df, "order_id", LOG_ARRIVAL_ORDER, results=result_count
            )
        )
    return table


def _backfill_and_read_messages(dataset: Dataset, join: JoinSpec) -> DataFrame:
    out = create_scratch_folder(dataset.spark, "backfill")
    backfill(dataset.logs(), out, [join.name])
    return open_backfilled_log(out, join.name).read().drop("tier_record_ts", "batch_id")


def _write_outputs(records: DataFrame, joins: list[JoinSpec], out: Folder) -> None:
    """Run the most inclusive join once and write each join's subset of the results in the same pass.

    ``joins`` must be all window joins or all table joins.
    """
    widest_join, *narrower_joins = sorted(
        joins, key=lambda join: len(REQUIRED_SIDES[join.how])
    )
    join_fn = window_join if widest_join.windowed else table_join
    joined_df = join_fn(
        *build_join_sides(records, "record_ts"), "customer_id", how=widest_join.how
    )
    messages_df = widest_join.messages(joined_df, narrower=narrower_joins)
    if narrower_joins:
        VersionedTable.replace_together(
            {join.how: open_backfilled_log(out, join.name) for join in joins},
            messages_df,
            "how",
        )
    else:
        open_backfilled_log(out, widest_join.name).replace(messages_df)
